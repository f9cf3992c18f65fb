WITH RECURSIVE teams(lead_id, member_id) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT lead_id, employee_id FROM teams JOIN employees ON reports_to = member_id
), own AS (
    SELECT employee_id, coalesce(sum(unit_price * quantity * (1 - discount)), 0) AS revenue
    FROM employees LEFT JOIN order_headers USING (employee_id) LEFT JOIN order_details USING (order_id)
    GROUP BY employee_id
)
SELECT lead_id AS employee_id, l.revenue AS own_revenue, count(*) AS team_size, sum(m.revenue) AS team_revenue
FROM teams JOIN own l ON l.employee_id = lead_id JOIN own m ON m.employee_id = member_id
GROUP BY lead_id, l.revenue
