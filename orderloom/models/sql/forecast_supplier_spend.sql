WITH monthly AS (
    SELECT supplier_id, datediff('month', DATE '2021-01-01', order_date) AS month_no, sum(order_total_amount) AS total
    FROM po_order WHERE order_date BETWEEN DATE '2021-01-01' AND DATE '2022-09-30' GROUP BY ALL
),
trend AS (
    SELECT supplier_id, regr_intercept(coalesce(total, 0), month_no) AS intercept,
        regr_slope(coalesce(total, 0), month_no) AS slope,
        count(total)::INTEGER AS active_months
    FROM (SELECT DISTINCT supplier_id, unnest(range(21)) AS month_no FROM monthly)
    LEFT JOIN monthly USING (supplier_id, month_no)
    GROUP BY supplier_id
)
SELECT supplier_id, (DATE '2021-01-01' + to_months(month_no))::DATE AS period,
    greatest(intercept + slope * month_no, 0) AS forecast_total, active_months
FROM (SELECT *, unnest([21, 22, 23]) AS month_no FROM trend)
