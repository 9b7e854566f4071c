SELECT currency, grouping(category, country, status)::INTEGER AS totalled, category, country, status,
    count(*) AS payments, count(DISTINCT card_id) AS cards, sum(amount) AS sum_amount, avg(amount) AS avg_amount
FROM $payments
GROUP BY currency, CUBE (category, country, status)
