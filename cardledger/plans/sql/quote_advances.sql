-- Cash-advance quotes for the four plans, rounded half up at the end.
WITH plans(instalments, rate) AS (VALUES (1, 23.00), (3, 55.10), (10, 55.80), (18, 67.94)),
q AS (
  SELECT customer_id, p.instalments, p.rate::DECIMAL(5,2) AS rate,
         limit_amount::DECIMAL(38,10) / (1 + p.rate::DECIMAL(10,6) / 100) AS adv
  FROM credit_limits, plans p WHERE limit_amount > 0
)
SELECT customer_id, instalments::INTEGER AS instalments, rate,
       round(adv, 2)::DECIMAL(18,2) AS advance, round(adv / instalments, 2)::DECIMAL(18,2) AS instalment_value
FROM q
