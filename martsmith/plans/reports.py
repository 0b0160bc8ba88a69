"""Registry of the reports that run on a directory of raw Parquet tables, keyed by name.

Each report takes a SparkSession and that directory and returns a DataFrame. Reports that write
their own tables also take an ``out_dir``, and those that train on historical data a ``cutoff``.
"""

from martsmith.analytics import (
    baskets,
    buyers,
    deliveries,
    estimates,
    locations,
    products,
    revenue,
    reviews,
    sellers,
)
from martsmith.incremental.delivery import delivery_mart_incremental
from martsmith.incremental.history import order_status_history, order_status_transitions
from martsmith.incremental.impact import order_change_impact
from martsmith.incremental.orders import orders_upsert
from martsmith.incremental.payments import payment_usage_incremental
from martsmith.incremental.products import products_upsert_from_files
from martsmith.incremental.sales import sales_mart_month_refresh
from martsmith.ingest import inspection, large_export, loads
from martsmith.ingest.delivery import delivery_job_from_files
from martsmith.marts import business, delivery, orders, sales, star
from martsmith.models import categories, demand, recommendations, segments, sentiment
from martsmith.models.delivery import delivery_days_prediction, late_delivery_prediction
from martsmith.plans.warehouse import warehouse_readback_audit
from martsmith.quality import audits, cleanup, reconciliation, validation

TOPICS = {
    "Marts": (
        business.statewise_total,
        business.statewise_payments,
        business.payment_usage,
        business.category_reviews,
        delivery.delivery_join,
        delivery.delivery_select,
        delivery.delivery_dates,
        delivery.delivery_metrics,
        delivery.delivery_table,
        sales.sales_join,
        sales.sales_category,
        sales.sales_item_detail,
        sales.sales_revenue_stage,
        sales.sales_table,
        star.sales_star_schema,
        orders.order_summary,
        orders.sales_allocated_revenue,
    ),
    "Landed exports": (
        loads.csv_sources_load,
        loads.csv_orders_load,
        loads.csv_reviews_load,
        large_export.csv_large_file_load,
        inspection.csv_schema_inference,
        inspection.csv_header_drift,
        inspection.strict_date_parsing,
        inspection.landing_file_arrivals,
        delivery_job_from_files,
    ),
    "Data quality": (
        audits.source_column_profile,
        audits.source_key_audit,
        audits.join_coverage_audit,
        validation.order_timeline_violations,
        validation.order_items_quarantine,
        validation.price_outliers,
        reconciliation.payment_reconciliation,
        reconciliation.sales_fanout_audit,
        warehouse_readback_audit,
        cleanup.latest_review_per_order,
        cleanup.city_name_cleanup,
        cleanup.category_name_cleanup,
        locations.geolocation_outliers,
    ),
    "Incremental upkeep": (
        orders_upsert,
        products_upsert_from_files,
        delivery_mart_incremental,
        sales_mart_month_refresh,
        payment_usage_incremental,
        order_status_history,
        order_status_transitions,
        order_change_impact,
    ),
    "Revenue and products": (
        revenue.revenue_cube,
        revenue.daily_revenue_trend,
        revenue.category_monthly_growth,
        revenue.installment_schedule,
        products.top_products_per_state_category,
        products.product_abc_classes,
        baskets.products_bought_together,
        baskets.copurchase_groups,
        baskets.product_centrality,
    ),
    "Deliveries and sellers": (
        locations.sales_with_locations,
        locations.freight_by_distance,
        deliveries.delivery_lane_percentiles,
        deliveries.fulfilment_stage_durations,
        deliveries.open_order_backlog,
        deliveries.delivery_survival_curve,
        sellers.seller_scorecard,
        sellers.seller_trailing_late_rate,
        sellers.delivery_time_attribution,
    ),
    "Reviews and buyers": (
        reviews.delay_vs_review_score,
        reviews.category_review_average,
        reviews.product_rating_at_purchase,
        reviews.complaint_terms_by_category,
        buyers.buyer_rfm_scores,
        buyers.buyer_cohort_retention,
        buyers.repeat_purchase_after_delay,
    ),
    "Estimates": (
        estimates.approx_distinct_buyers,
        estimates.approx_rolling_category_buyers,
        estimates.approx_delivery_quantiles,
        estimates.approx_best_sellers,
    ),
    "Models": (
        late_delivery_prediction,
        delivery_days_prediction,
        sentiment.review_sentiment_model,
        categories.product_category_prediction,
        recommendations.buyer_product_recommendations,
        segments.buyer_segments,
        demand.category_demand_forecast,
    ),
}

REPORTS = {report.__name__: report for reports in TOPICS.values() for report in reports}
