-- Test error of predicting the mean training rating.
WITH s AS (SELECT count(*) AS train_rows, avg(overall) AS train_mean FROM rating_train)
SELECT s.train_rows::BIGINT AS train_rows, (SELECT count(*) FROM rating_test)::BIGINT AS test_rows, s.train_mean,
       (SELECT sqrt(avg((s.train_mean - overall) * (s.train_mean - overall))) FROM rating_test) AS baseline_rmse
FROM s
