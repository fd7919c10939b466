"""DuckDB SQL for the intake queries. Generated IDs and free-form text cannot be reproduced and are omitted."""

from shoplake.plans.common_sql import (
    PAYLOAD_OBJECT,
    extract_json_string,
    parse_timestamp,
    with_event_time,
)

_KINDS = "['order_placed', 'order_shipped', 'page_view']"
_CATEGORIES = "['electronics', 'clothing', 'home', 'sports', 'books', 'beauty']"
_CARRIERS = "['UPS', 'FedEx', 'USPS', 'DHL']"
_DEVICES = "['desktop', 'mobile', 'tablet']"


def _parse_number(key: str) -> str:
    text = f"(doc ->> '$.{key}')"
    is_numeric = rf"regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({text} AS DOUBLE)) THEN {text}::DOUBLE END"


def _field_error(key: str, when_clauses: str, optional: bool = False) -> str:
    return f"""'{key}:' || CASE
        WHEN json_type(doc, '$.{key}') IS NULL THEN {"NULL" if optional else "'missing'"}
        WHEN json_type(doc, '$.{key}') = 'NULL' THEN 'null' {when_clauses} END"""


def _string_field_error(key: str, optional: bool = False) -> str:
    return _field_error(
        key, f"WHEN {extract_json_string(key)} IS NULL THEN 'type'", optional
    )


def _normalize_enum_value(text: str, allowed: str) -> str:
    return f"coalesce([v FOR v IN {allowed} IF lower(v) = lower(trim({text}, ' '))][1], {text})"


def _validated_events_sql(repair: bool = False) -> str:
    def enum_field_error(key: str, allowed: str, optional: bool = False) -> str:
        value = (
            _normalize_enum_value(extract_json_string(key), allowed)
            if repair
            else extract_json_string(key)
        )
        return _field_error(
            key,
            f"WHEN list_contains({allowed}, {value}) IS NOT TRUE THEN 'enum'",
            optional,
        )

    event_type_error = enum_field_error("event_type", "[kind]", optional=True)
    timestamp_error = _field_error(
        "timestamp", "WHEN sent_at IS NULL THEN 'type'", optional=True
    )
    quantity_checks = "WHEN (quantity = floor(quantity)) IS NOT TRUE THEN 'type' WHEN quantity NOT BETWEEN 1 AND 100 THEN 'range'"
    return f"""(
    SELECT *, printf('%.2f', price)::DOUBLE AS rounded_price, CASE
        WHEN list_contains({_KINDS}, kind) IS NOT TRUE THEN 'kind:unknown'
        WHEN doc IS NULL THEN 'payload:malformed'
        WHEN kind = 'order_placed' THEN concat_ws(',', {event_type_error}, {_string_field_error("order_id", optional=True)},
            {_string_field_error("customer_id")}, {_string_field_error("product_id")}, {enum_field_error("category", _CATEGORIES)},
            {_field_error("quantity", quantity_checks)},
            {_field_error("price", "WHEN price IS NULL THEN 'type' WHEN price <= 0 THEN 'range'")}, {timestamp_error})
        WHEN kind = 'order_shipped' THEN concat_ws(',', {event_type_error}, {_string_field_error("order_id")},
            {enum_field_error("carrier", _CARRIERS)}, {_string_field_error("tracking_number")},
            {_field_error("estimated_delivery", "WHEN due IS NULL THEN 'type' WHEN due <= received_at THEN 'past'")}, {timestamp_error})
        ELSE concat_ws(',', {event_type_error}, {_string_field_error("session_id")}, {_string_field_error("customer_id")}, {_string_field_error("product_id")},
            {_string_field_error("page_url")}, {enum_field_error("device_type", _DEVICES)}, {timestamp_error})
        END AS errors,
        CASE WHEN errors <> '' THEN 'orders.dlq' WHEN kind = 'order_placed' THEN 'orders.placed'
             WHEN kind = 'order_shipped' THEN 'orders.shipped' ELSE 'page.views' END AS topic
    FROM (
        SELECT intake_id, received_at, payload, doc, {_normalize_enum_value("kind", _KINDS) if repair else "kind"} AS kind,
               {_parse_number("quantity")} AS quantity, {_parse_number("price")} AS price,
               {parse_timestamp(extract_json_string("timestamp"))} AS sent_at, {parse_timestamp(extract_json_string("estimated_delivery"))} AS due
        FROM (SELECT *, {PAYLOAD_OBJECT} AS doc FROM raw_events)))"""


def _validation_results_sql(event_type: str) -> str:
    return f"SELECT intake_id, errors = '' AS valid, errors FROM {_validated_events_sql()} WHERE kind = '{event_type}'"


ACCEPTED_ORDERS = f"(SELECT * FROM {_validated_events_sql()} WHERE kind = 'order_placed' AND errors = '')"

VALIDATE_ORDERS = _validation_results_sql("order_placed")
VALIDATE_SHIPMENTS = _validation_results_sql("order_shipped")
VALIDATE_PAGE_VIEWS = _validation_results_sql("page_view")

NORMALIZED_ORDERS_WITHOUT_NEW_IDS = f"""
SELECT intake_id, kind AS event_type, doc ->> '$.order_id' AS sent_order_id, doc ->> '$.customer_id' AS customer_id,
       doc ->> '$.product_id' AS product_id, doc ->> '$.category' AS category, quantity::INT AS quantity,
       rounded_price AS price, coalesce(sent_at, received_at) AS event_time
FROM {ACCEPTED_ORDERS}
"""

PUBLISHED_EVENTS_WITHOUT_TEXT = f"""
SELECT intake_id, topic, kind AS event_type, CASE WHEN errors = ''
THEN coalesce(sent_at, received_at) END AS event_time,
       CASE WHEN topic = 'orders.placed' THEN rounded_price END AS price
FROM {_validated_events_sql()}
"""

DEAD_LETTERS_WITHOUT_ERROR_TEXT = f"""
SELECT intake_id, kind AS event_type, regexp_replace(errors, ':[a-z]+', '', 'g') AS bad_fields, payload, received_at
FROM {_validated_events_sql()} WHERE errors <> ''
"""

CUSTOM_ORDER_RULES = f"""
SELECT intake_id, customer_id, price, errors = '' AS valid, errors
FROM (
    SELECT intake_id, trim(doc ->> '$.customer_id', ' ') AS customer_id, rounded_price AS price,
           concat_ws(',', CASE WHEN NOT regexp_full_match(customer_id, 'cust_[0-9]+') THEN 'customer_id:custom' END,
                          CASE WHEN rounded_price NOT BETWEEN 0.01 AND 100000 THEN 'price:custom' END) AS errors
    FROM {ACCEPTED_ORDERS})
"""

REPLAY_DEAD_LETTERS = f"""
SELECT intake_id, again.kind AS event_type, again.errors = '' AS recovered, again.topic
FROM {_validated_events_sql()} AS at_intake JOIN {_validated_events_sql(repair=True)} AS again USING (intake_id)
WHERE at_intake.errors <> ''
"""

SERIALIZE_PAGE_VIEWS = f"""
SELECT 'page.views' AS topic,
       json_object('event_type', event_type, 'session_id', session_id, 'customer_id', customer_id,
                   'product_id', product_id, 'page_url', page_url, 'device_type', device_type,
                   'timestamp',
                   replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''))::VARCHAR AS message
FROM {with_event_time("page_views")}
"""
