-- Order revenue and count per sales region.
SELECT r.r_name AS region, sum(o.o_totalprice::DECIMAL(12,2)) AS total_revenue, count(*) AS order_count
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY 1 ORDER BY total_revenue DESC
