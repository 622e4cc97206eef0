WITH b AS (
  SELECT customer_unique_id, CAST(days_last_purchase AS INTEGER) AS recency,
         CAST(total_number_of_purchases AS BIGINT) AS frequency,
         CAST(monetary_value_sum AS DOUBLE) AS monetary
  FROM {{customer_summary}} c),
q AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS rq,
         quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS fq,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mq
  FROM b),
s AS (
  SELECT b.*,
    CAST(5 - ((recency > rq[1])::INT + (recency > rq[2])::INT + (recency > rq[3])::INT + (recency > rq[4])::INT) AS INTEGER) AS r_score,
    CAST(1 + (frequency > fq[1])::INT + (frequency > fq[2])::INT + (frequency > fq[3])::INT + (frequency > fq[4])::INT AS INTEGER) AS f_score,
    CAST(1 + (monetary > mq[1])::INT + (monetary > mq[2])::INT + (monetary > mq[3])::INT + (monetary > mq[4])::INT AS INTEGER) AS m_score
  FROM b, q)
SELECT customer_unique_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champions'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'new'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'lost'
            ELSE 'regular' END AS segment
FROM s
