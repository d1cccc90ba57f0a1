"""Map each query to the reference SQL that defines its expected result."""

from cupel.plans.audits import queries as audits
from cupel.plans.audits import sql as audits_sql
from cupel.plans.customers import queries as customers
from cupel.plans.customers import sql as customers_sql
from cupel.plans.employees import queries as employees
from cupel.plans.employees import sql as employees_sql
from cupel.plans.orders import queries as orders
from cupel.plans.orders import sql as orders_sql
from cupel.plans.retail import queries as retail
from cupel.plans.retail import sql as retail_sql
from cupel.plans.shop import queries as shop
from cupel.plans.shop import sql as shop_sql
from cupel.plans.tracks import queries as tracks
from cupel.plans.tracks import sql as tracks_sql
from cupel.plans.trips import queries as trips
from cupel.plans.trips import sql as trips_sql
from cupel.plans.weather import queries as weather
from cupel.plans.weather import sql as weather_sql
from cupel.streaming import queries as streams
from cupel.streaming import sql as streams_sql

REFERENCE_SQL = {
    trips.trips_lakehouse: trips_sql.TABLE_TOTALS,
    trips.trips_bronze: trips_sql.BRONZE,
    trips.trips_silver: trips_sql.SILVER,
    trips.trips_hourly_revenue: trips_sql.HOURLY_REVENUE,
    trips.trips_weekday_distance_tip: trips_sql.WEEKDAY_DISTANCE_TIP,
    trips.trips_most_expensive: trips_sql.MOST_EXPENSIVE,
    trips.trips_district_flows: trips_sql.DISTRICT_FLOWS,
    trips.trips_zone_running_revenue: trips_sql.ZONE_RUNNING_REVENUE,
    trips.trips_fare_quantiles: trips_sql.FARE_QUANTILES,
    trips.trips_frequent_routes: trips_sql.FREQUENT_ROUTES,
    trips.trips_column_profile: trips_sql.COLUMN_PROFILE,
    trips.trips_delivery_drift: trips_sql.DELIVERY_DRIFT,
    trips.trips_fare_limits: trips_sql.FARE_LIMITS,
    trips.trips_quality_audit: trips_sql.QUALITY_AUDIT,
    trips.trips_extended_audit: trips_sql.EXTENDED_AUDIT,
    trips.trips_tip_audit: trips_sql.TIP_AUDIT,
    trips.trips_quality_trend: trips_sql.QUALITY_TREND,
    trips.trips_quarantine: trips_sql.QUARANTINE,
    trips.trips_quarantine_release: trips_sql.HOURS_AFTER_RELEASE,
    trips.trips_rule_overlap: trips_sql.RULE_OVERLAP,
    trips.trips_gate_stop_and_rerun: trips_sql.GATE_OUTCOMES,
    trips.trips_late_file_backfill: trips_sql.DAILY_SUMMARY_AFTER_BACKFILL,
    tracks.tracks_lakehouse: tracks_sql.TABLE_TOTALS,
    tracks.tracks_bronze: tracks_sql.BRONZE,
    tracks.tracks_silver: tracks_sql.SILVER,
    tracks.tracks_top_artists: tracks_sql.TOP_ARTISTS,
    tracks.tracks_genre_stats: tracks_sql.GENRE_STATS,
    tracks.tracks_yearly_trends: tracks_sql.YEARLY_TRENDS,
    tracks.tracks_top_artists_per_genre: tracks_sql.TOP_ARTISTS_PER_GENRE,
    tracks.tracks_quality_audit: tracks_sql.QUALITY_AUDIT,
    tracks.tracks_duplicate_ids: tracks_sql.DUPLICATE_IDS,
    tracks.tracks_duplicate_groups: tracks_sql.SAME_SONG_GROUPS,
    weather.weather_lakehouse: weather_sql.TABLE_TOTALS,
    weather.weather_bronze: weather_sql.BRONZE,
    weather.weather_silver: weather_sql.SILVER,
    weather.weather_city_comparison: weather_sql.CITY_RANKS,
    weather.weather_windy_cities: weather_sql.WINDY_CITIES,
    weather.weather_city_daily_summary: weather_sql.CITY_DAILY_SUMMARY,
    weather.weather_quality_audit: weather_sql.QUALITY_AUDIT,
    weather.weather_rejected_responses: weather_sql.REJECTED_RESPONSES,
    weather.weather_display_lines: weather_sql.DISPLAY_LINES,
    weather.weather_city_freshness: weather_sql.CITY_FRESHNESS,
    weather.weather_feed_cross_check: weather_sql.FEED_DIFFERENCES,
    weather.weather_run_by_layer: weather_sql.LAYER_CALL_OUTCOMES,
    orders.orders_lakehouse: orders_sql.TABLE_TOTALS,
    orders.orders_bronze: orders_sql.BRONZE,
    orders.orders_silver: orders_sql.SILVER,
    orders.orders_top_products: orders_sql.TOP_PRODUCTS,
    orders.orders_country_revenue: orders_sql.COUNTRY_REVENUE,
    orders.orders_format_violations: orders_sql.FORMAT_VIOLATIONS,
    orders.orders_layer_reconciliation: orders_sql.LINE_RECONCILIATION,
    orders.orders_incremental_merge: orders_sql.CURRENT_ORDERS,
    retail.retail_top_customers: retail_sql.TOP_CUSTOMER_LINES,
    retail.retail_clean_lines: retail_sql.CLEAN_LINES,
    retail.retail_line_reconciliation: retail_sql.LINE_RECONCILIATION,
    retail.retail_infer_column_types: retail_sql.COLUMN_TYPES,
    retail.retail_customer_rank_by_country: retail_sql.RANK_BY_COUNTRY,
    retail.retail_customer_running_spend: retail_sql.DAILY_RUNNING_SPEND,
    retail.retail_frequent_baskets: retail_sql.FREQUENT_BASKETS,
    shop.shop_star_metrics: shop_sql.STAR_METRICS,
    shop.shop_enriched_orders: shop_sql.ENRICHED_ORDERS,
    shop.shop_orphan_orders: shop_sql.ORPHAN_ORDERS,
    shop.shop_tier_revenue_restated: shop_sql.TIER_REVENUE_RESTATED,
    customers.customers_merge_upsert: customers_sql.MERGED,
    customers.customers_as_of_version: customers_sql.AS_OF_VERSION_3,
    customers.customers_table_history: customers_sql.TABLE_HISTORY,
    customers.customers_version_diff: customers_sql.CHANGES_SINCE_VERSION_2,
    customers.customers_state_timeline: customers_sql.STATE_TIMELINE,
    customers.customers_restore_version: customers_sql.RESTORE_STAGES,
    customers.customers_delete_inactive: customers_sql.DELETION_OUTCOMES,
    customers.configured_quality_gate: customers_sql.UPDATE_AUDIT,
    audits.quality_audit_history: audits_sql.CHECK_HISTORY,
    employees.employees_above_average: employees_sql.ABOVE_AVERAGE,
    streams.orders_stream_ingest: streams_sql.INGESTED_REVENUE,
    streams.orders_stream_restart: streams_sql.ORDERS_BY_RUN,
    streams.orders_stream_product_totals: streams_sql.PRODUCT_TOTALS,
    streams.orders_stream_lakehouse: streams_sql.DAILY_ORDER_REVENUE,
    streams.orders_stream_quality_gate: streams_sql.FILE_VALIDATION_RESULTS,
    streams.weather_stream_ingest: streams_sql.INGESTED_READINGS,
    streams.weather_stream_crash_recovery: streams_sql.PARTITION_COUNTS,
    streams.weather_stream_quality_split: streams_sql.MESSAGE_DESTINATIONS,
    streams.weather_stream_window_stats: streams_sql.WINDOW_STATS,
    streams.weather_stream_latest_by_city: streams_sql.LATEST_BY_CITY,
    streams.weather_stream_wind_spells: streams_sql.WIND_SESSIONS,
    streams.trips_stream_district_hours: streams_sql.DISTRICT_HOURS,
    streams.customers_stream_merge: streams_sql.CURRENT_CUSTOMERS,
}
