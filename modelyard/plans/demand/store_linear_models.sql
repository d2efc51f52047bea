-- Each store's least-squares fit, by Cramer's rule on the covariances of price (p), promotion (q),
-- weekend (w) and demand (y).
WITH daily AS (
    SELECT *
    FROM store_demand
    QUALIFY report_id = max(report_id) OVER (PARTITION BY store_id, sale_date)
),
days AS (
    SELECT store_id, price_per_kg AS p, promo AS q, (isodow(sale_date) >= 6)::INTEGER AS w,
           demand AS y
    FROM daily
    WHERE NOT isnan(demand) AND NOT isnan(price_per_kg) AND promo IS NOT NULL
),
moments AS (
    SELECT store_id, count(*) AS days_used, avg(p) AS mp, avg(q) AS mq, avg(w) AS mw, avg(y) AS my,
           var_pop(p) AS pp, var_pop(q) AS qq, var_pop(w) AS ww,
           covar_pop(p, q) AS pq, covar_pop(p, w) AS pw, covar_pop(q, w) AS qw,
           covar_pop(p, y) AS py, covar_pop(q, y) AS qy, covar_pop(w, y) AS wy
    FROM days
    GROUP BY store_id
),
cofactors AS (
    SELECT *, qq * ww - qw * qw AS cpp, pp * ww - pw * pw AS cqq, pp * qq - pq * pq AS cww,
           pw * qw - pq * ww AS cpq, pq * qw - pw * qq AS cpw, pq * pw - pp * qw AS cqw,
           pp * cpp + pq * cpq + pw * cpw AS determinant,
           if(days_used > 3 AND determinant > 1e-10 * pp * qq * ww, determinant, NULL) AS divisor
    FROM moments
),
solved AS (
    SELECT store_id, days_used, (cpp * py + cpq * qy + cpw * wy) / divisor AS bp,
           (cpq * py + cqq * qy + cqw * wy) / divisor AS bq,
           (cpw * py + cqw * qy + cww * wy) / divisor AS bw, my - bp * mp - bq * mq - bw * mw AS b0
    FROM cofactors
)
SELECT store_id, days_used, if(abs(b0) < 1e-6, 0, b0) AS intercept,
       if(abs(bp) < 1e-6, 0, bp) AS price_effect, if(abs(bq) < 1e-6, 0, bq) AS promo_effect,
       if(abs(bw) < 1e-6, 0, bw) AS weekend_effect
FROM solved
