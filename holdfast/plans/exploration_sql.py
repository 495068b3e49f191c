"""DuckDB queries for the exploration reports."""

from holdfast.plans.common_sql import count_where, finite, round_half_up, union_all

ROW_COUNTS = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("customers", "service_tickets", "churn_labels")
)

PREVIEW_ROWS = "SELECT * FROM customers ORDER BY customer_id LIMIT 10"

CHURN_OVERVIEW = f"""
    SELECT churn, count(*) AS customer_count,
           {round_half_up('100 * count(*) / (SELECT count(*) FROM customers)', 1)} AS pct,
           {round_half_up('avg(tenure_months)', 1)} AS avg_tenure,
           {round_half_up(f'favg({finite("monthly_charges")})', 2)} AS avg_monthly_charges,
           {round_half_up(f'favg({finite("total_charges")})', 2)} AS avg_total_charges,
           {round_half_up('sum(tickets) / count(*)', 1)} AS avg_tickets_per_customer
    FROM (SELECT *, (SELECT count(*) FROM service_tickets t WHERE t.customer_id = c.customer_id)
                        AS tickets
          FROM customers c)
    GROUP BY churn"""

CHURN_BY_SEGMENT = """
    SELECT attribute, segment, churn, count(*) AS customer_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute, segment) AS pct_of_segment
    FROM customers UNPIVOT INCLUDE NULLS (segment FOR attribute IN (
        contract_type, payment_method, internet_service, phone_service, paperless_billing,
        partner, dependents))
    GROUP BY attribute, segment, churn"""

TICKET_CATEGORY_COUNTS = """
    SELECT category, count(*) AS ticket_count,
           row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST)::INT AS volume_rank
    FROM service_tickets GROUP BY category"""

TICKET_MIX_BY_COHORT = """
    SELECT cohort, category, count(*) AS ticket_count,
           count(DISTINCT customer_id) AS customer_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS pct_of_cohort
    FROM (SELECT t.customer_id, category,
                 CASE WHEN c.customer_id IS NULL THEN 'unmatched' WHEN churn = 'Yes' THEN 'churned'
                      WHEN churn IS NULL THEN 'unlabelled' ELSE 'retained' END AS cohort
          FROM service_tickets t LEFT JOIN customers c ON c.customer_id = t.customer_id)
    GROUP BY cohort, category"""

_RECENT = "o_orderdate >= '1998-12-01' AND o_orderdate < '2000-12-01'"
_URGENT = f"{_RECENT} AND o_orderpriority IN ('1-URGENT', '2-HIGH')"

ORDER_ACTIVITY_BY_CHURN = f"""
    SELECT segment, churned, count(*) AS customer_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY segment) AS pct_of_segment,
           {count_where('recent = 0')} AS inactive_customers,
           sum(recent)::BIGINT AS activity_orders, sum(urgent)::BIGINT AS high_priority_orders,
           avg(recent) AS orders_per_customer
    FROM (SELECT c_mktsegment AS segment,
                 coalesce(max(o_orderdate) < '2000-12-01', true) AS churned,
                 {count_where(_RECENT)} AS recent, {count_where(_URGENT)} AS urgent
          FROM customer LEFT JOIN orders ON o_custkey = c_custkey
          GROUP BY c_custkey, c_mktsegment)
    GROUP BY segment, churned"""
