"""Registry of built-in queries by topic. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from martwright.analytics import (
    estimates,
    geography,
    identities,
    orders,
    products,
    sales,
)
from martwright.learning import demand, order_loss, segments, subcategories, suggestions
from martwright.plans import (
    loads,
    promotions,
    reports,
)
from martwright.quality import (
    feed_audits,
    history_audits,
    profiles,
    quarantine,
    reconciliation,
    warehouse_audits,
)
from martwright.streaming import intake
from martwright.trials import dirty_feeds, sampling

TOPICS = {
    "Reports": (
        reports.report_daily_sales,
        reports.report_revenue_by_state,
        reports.report_revenue_by_state_complete,
        reports.compare_customer_attribution,
    ),
    "Data quality": (
        profiles.profile_order_status,
        profiles.profile_duplicate_orders,
        profiles.profile_duplicate_order_lines,
        profiles.profile_bronze_columns,
        profiles.distinct_parent_keys,
        profiles.parse_feed_times,
        profiles.parse_feed_numbers,
        quarantine.quarantine_bronze_rows,
        feed_audits.audit_tied_orders,
        feed_audits.audit_orphan_keys,
        feed_audits.audit_late_rows,
        feed_audits.flag_price_outliers,
        history_audits.audit_history_intervals,
        history_audits.lookup_customer_versions,
        warehouse_audits.audit_star_integrity,
        warehouse_audits.audit_stale_facts,
        warehouse_audits.audit_missed_sales,
        reconciliation.reconcile_order_totals,
        reconciliation.reconcile_line_flow,
    ),
    "Analyses": (
        sales.sales_detail,
        sales.sales_rollup,
        sales.revenue_by_order_status,
        sales.promotion_summary,
        products.top_products_per_category,
        products.daily_sales_trend,
        products.product_abc_classes,
        products.margin_at_order_date,
        products.frequent_product_sets,
        orders.order_status_milestones,
        orders.customer_cohort_retention,
        orders.customer_rfm_scores,
        geography.customer_state_moves,
        geography.monthly_customer_snapshots,
        geography.conform_customer_states,
        identities.resolve_customer_identities,
        identities.build_customer_master,
        identities.match_similar_customers,
        estimates.approx_distinct_buyers,
        estimates.approx_order_value_quantiles,
        estimates.approx_hot_keys,
    ),
    "Models": (
        segments.segment_customers,
        order_loss.predict_order_loss,
        demand.forecast_category_demand,
        suggestions.recommend_products,
        subcategories.impute_product_subcategory,
    ),
    "Trial data": (
        dirty_feeds.make_dirty_products,
        dirty_feeds.make_dirty_customers,
        dirty_feeds.make_dirty_orders,
        dirty_feeds.make_dirty_order_items,
        sampling.sample_customer_slice,
    ),
}

QUERIES = {query.__name__: query for queries in TOPICS.values() for query in queries}
