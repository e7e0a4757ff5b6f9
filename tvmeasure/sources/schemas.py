"""Explicit schemas for all input tables. Schemas are never inferred from files."""

SCHEMAS = {
    "ad_delivery": """
        event_id bigint, event_ts timestamp_ntz, partition_ts timestamp_ntz, event_kind int,
        dropped boolean, exchange_id int, seller_id string, device_country string,
        ad_ids_csv string, audience_ids array<string>,
        campaign_id bigint, flight_id bigint, creative_id bigint
    """,
    "hardware_event": """
        device_key string, event_ts timestamp_ntz, partition_ts timestamp_ntz,
        partition_country string, model_year int, screen_inches int, firmware string
    """,
    "app_open": """
        device_key string, app_id string, event_ts timestamp_ntz, partition_ts timestamp_ntz,
        partition_country string
    """,
    "app_session": """
        device_key string, app_id string, start_ts timestamp_ntz, end_ts timestamp_ntz,
        country string, partition_country string, partition_ts timestamp_ntz
    """,
    "identity_map": """
        device_id string, device_key string, ad_id string, audience_id string,
        linked_at timestamp_ntz
    """,
    "app_catalog": "app_id string, product_name string, genre string",
    "opportunity": """
        deal_ref string, crm_campaign_id string, sales_order_id bigint, sales_order_name string,
        modified_at timestamp_ntz
    """,
    "sales_order": """
        sales_order_id bigint, sales_order_name string, order_start_date date,
        order_end_date date, time_zone string, modified_at timestamp_ntz
    """,
    "campaign_attr": """
        campaign_id bigint, rate_type string, net_unit_cost decimal(18,4), sales_order_id bigint,
        line_item_id bigint, external_id bigint
    """,
    "ad_object": """
        object_id bigint, object_kind string, object_name string, start_ts timestamp_ntz,
        end_ts timestamp_ntz, campaign_id bigint
    """,
    "placement_upload": """
        upload_id bigint, line_no int, uploaded_at timestamp_ntz, line_text string
    """,
    "run_event": """
        run_id bigint, step bigint, task_name string, logged_at timestamp_ntz, message string,
        error_code int, error_message string, alert_headers string, alert_body string
    """,
    "line_item_goal": """
        line_item_id bigint, revision int, booked_impressions bigint, start_date date, end_date date
    """,
}

# The four event feeds, which are loaded every half hour.
FEEDS = ("ad_delivery", "hardware_event", "app_open", "app_session")

# The fields of a placement mapping file, in column order.
PLACEMENT_FIELDS = {
    "deal_id": "bigint",
    "line_item_name": "string",
    "campaign_start": "timestamp_ntz",
    "campaign_end": "timestamp_ntz",
    "campaign_name": "string",
    "campaign_id": "bigint",
    "flight_name": "string",
    "flight_id": "bigint",
    "creative_name": "string",
    "creative_id": "bigint",
}
