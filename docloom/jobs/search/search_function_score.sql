WITH measured AS (
    SELECT *, CAST(greatest(coalesce(total_amount, 1), 0) AS DOUBLE) AS amount,
           coalesce(greatest(abs(epoch(order_date) - epoch(TIMESTAMP '2024-12-01')) / 86400 - 7, 0) / 30, 0) AS x
    FROM order_documents WHERE employee IS NOT NULL
)
SELECT order_id, log10(1 + 1.2 * amount) AS value_factor, pow(0.5, x * x) AS gauss_decay, pow(0.5, x) AS exp_decay,
       greatest(1 - x / 2, 0) AS linear_decay,
       value_factor + gauss_decay + 0.5 + CASE WHEN customer.country = 'Brelund' THEN 2 ELSE 0 END AS score
FROM measured
