"""Explicit schemas for the extracts. Schema inference is not used, so an empty extract keeps its columns."""

MONTH_COLUMNS = tuple(f"m{month:02d}" for month in range(1, 13))

ERP_SCHEMAS = {
    "ledger_lines": """
        transaction_id bigint, line_no int, account_id bigint, period_id bigint, subsidiary_id bigint,
        department_id bigint, amount decimal(18,2)""",
    "transaction_lines": """
        transaction_id bigint, line_no int, is_mainline string, account_id bigint, department_id bigint,
        amount decimal(18,2)""",
    "erp_transactions": """
        transaction_id bigint, tran_type string, tran_date date, customer_id bigint, subsidiary_id bigint,
        created_at timestamp, modified_at timestamp, memo string""",
    "erp_customers": """
        customer_id bigint, customer_name string, industry string, subsidiary_id bigint, is_inactive string""",
    "gl_accounts": """
        account_id bigint, account_number string, account_name string, account_type string, general_rate string,
        is_inactive string, parent_id bigint, description string""",
    "accounting_periods": """
        period_id bigint, period_name string, start_date date, is_adjust string, is_quarter string, is_year string""",
    "org_units": """
        unit_id bigint, kind string, unit_name string, parent_id bigint, is_inactive string, country string""",
}

CRM_SCHEMAS = {
    "crm_deals": """
        deal_id bigint, pulled_at timestamp, deal_name string, amount string, stage_id string, pipeline_id string,
        closed_at string, created_at string, modified_at string, owner_id string, probability string, is_won string,
        is_closed string, lead_source string, next_step string, customer_id bigint,
        stage_history array<struct<stage_id string, entered_at timestamp>>""",
    "crm_catalog": """
        entry_id bigint,
        pipeline_def struct<
            pipeline_id string, pipeline_label string,
            stages array<struct<
                stage_id string, stage_label string, display_order int, metadata struct<probability string>>>>,
        owner_def struct<owner_id string, email string, first_name string, last_name string>,
        property_def struct<
            object_type string, property_name string, property_label string, data_type string, field_type string,
            group_name string, description string, has_unique_value boolean, hidden boolean,
            choices array<struct<choice_label string>>>""",
}

SCHEMAS = {
    **ERP_SCHEMAS,
    **CRM_SCHEMAS,
    "budget_lines": "account_number string, account_name string, department_id bigint, fiscal_year int, "
    + ", ".join(f"{name} string" for name in MONTH_COLUMNS),
    "close_task_log": """
        update_id bigint, task_id bigint, subsidiary_id bigint, close_month date, phase string, task_name string,
        due_rule string, status string, updated_at timestamp, notes string""",
    "balance_support": """
        item_id bigint, submitted_at timestamp, subsidiary_id bigint, account_id bigint, balance_date date,
        source string, amount decimal(18,2)""",
    "api_pages": """
        response_id bigint, pull_id bigint, object_type string, page_no int, fetched_at timestamp, http_status int,
        body string""",
}

# JSON bodies in api_pages. Array entries are first read as strings, so one malformed entry cannot fail the whole page.
PAGE_BODY_SCHEMA = (
    "items array<string>, hasMore string, results array<string>, paging string"
)
ERP_ITEM_SCHEMA = """
    transaction_id string, tran_type string, tran_date string, customer_id string, subsidiary_id string,
    modified_at string"""
CRM_RECORD_SCHEMA = "id string, properties map<string, string>"
CRM_RECORD_ID_SCHEMA = "id string"
