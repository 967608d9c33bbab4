"""The jobs that take a session and a warehouse location and return a DataFrame, by name."""

from starcellar.maintenance import backfill, rollback
from starcellar.maintenance import dimensions as dimension_repairs
from starcellar.maintenance import facts as fact_repairs
from starcellar.models import categories, demand, elasticity, recommendations, segments
from starcellar.models import stores as store_matching
from starcellar.plans import create, dimensions, load, transform
from starcellar.quality import dimensions as dimension_checks
from starcellar.quality import duplicates
from starcellar.quality import facts as fact_checks
from starcellar.quality import feed as feed_checks
from starcellar.quality import landing as landing_checks
from starcellar.reports import exports, feed, invoices, items, sales, stores
from starcellar.streaming import totals, uploads, vendors

JOBS = {
    job.__name__: job
    for job in (
        create.create_warehouse,
        create.rebuild_warehouse,
        transform.transform_increment,
        dimensions.load_date_dim,
        dimensions.load_store_dim,
        dimensions.load_item_dim,
        dimensions.load_vendor_dim,
        load.load_sales_fact,
        load.quarantine_rejected_sales,
        load.load_run_counts,
        load.load_id_warnings,
        landing_checks.landing_file_check,
        landing_checks.preview_landing_files,
        landing_checks.ledger_reconciliation,
        feed_checks.null_profile,
        feed_checks.approx_column_cardinality,
        feed_checks.approx_heavy_keys,
        feed_checks.invalid_numeric_report,
        feed_checks.price_range_check,
        feed_checks.sale_arithmetic_check,
        feed_checks.dropped_backlog_rows,
        feed_checks.file_quality_scorecard,
        duplicates.lookup_invoice_line,
        duplicates.latest_sale_lines,
        duplicates.duplicate_key_rows,
        duplicates.duplicate_full_rows,
        duplicates.correction_field_changes,
        dimension_checks.duplicate_dimension_keys,
        dimension_checks.dimension_history_audit,
        dimension_checks.unmatched_dimension_keys,
        dimension_checks.join_fanout_check,
        dimension_checks.store_change_preview,
        fact_checks.warehouse_totals,
        fact_checks.find_skipped_rows,
        fact_checks.duplicate_fact_lines,
        fact_checks.find_value_in_facts,
        fact_checks.fact_integrity_audit,
        dimension_repairs.repair_dimension_duplicates,
        dimension_repairs.repair_item_history,
        dimension_repairs.replay_store_history,
        dimension_repairs.add_missing_dates,
        dimension_repairs.add_missing_stores,
        backfill.backfill_skipped_sales,
        rollback.roll_back_loads,
        fact_repairs.upsert_fact_corrections,
        fact_repairs.compact_fact_table,
        fact_repairs.reload_rejected_sales,
        fact_repairs.rekey_facts_as_of_sale,
        feed.quarterly_profit_report,
        feed.analysis_sale_measures,
        feed.all_below_one_rows,
        feed.preview_staged_rows,
        feed.sample_invoices,
        sales.monthly_category_growth,
        sales.geography_rollup,
        sales.top_items_per_county,
        sales.vendor_share_by_year,
        sales.weekday_sales_pivot,
        stores.store_rolling_revenue,
        stores.store_order_cadence,
        items.item_price_periods,
        items.item_abc_classes,
        items.price_change_effect,
        items.unusual_quantities,
        invoices.approx_category_reach,
        invoices.approx_invoice_quantiles,
        invoices.items_bought_together,
        invoices.frequent_item_sets,
        exports.export_csv_batches,
        exports.export_wide_sales,
        demand.forecast_category_demand,
        categories.predict_missing_category,
        segments.segment_stores,
        recommendations.recommend_store_items,
        elasticity.category_price_elasticity,
        store_matching.store_identity_groups,
        store_matching.standardize_store_addresses,
        totals.stream_daily_county_sales,
        totals.stream_corrected_store_totals,
        vendors.stream_vendor_history,
        uploads.route_upload_events,
        uploads.stream_upload_bursts,
    )
}
