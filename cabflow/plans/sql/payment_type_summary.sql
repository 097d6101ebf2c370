SELECT payment_type, count(*) AS trips, sum(fare_amount) AS fare, sum(tip_amount) AS tips,
       sum(tip_amount) / NULLIF(sum(fare_amount), 0) AS tip_share
FROM trips GROUP BY ALL
