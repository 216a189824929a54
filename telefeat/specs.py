"""Declared schemas, rules and the export's feature layout.

Only this module and :mod:`telefeat.plans.features` know the telecom tables;
the operators are generic over key and column names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
BOOL = BooleanType()
TEXT = StringType()
DATE = DateType()
TS = TimestampNTZType()
MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)

EPOCH = "1970-01-01T00:00:00"


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """One source table: its columns, required columns, text limits and history date."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ("id",)
    text_limits: dict[str, int] = field(default_factory=dict)
    # The date that orders a history table's rows per customer (None: not a history table).
    date_col: str | None = None
    # Column holding the subscriber key: "id" for the hub, "customer_id" for children.
    customer_col: str = "customer_id"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def is_child(self) -> bool:
        return self.customer_col == "customer_id"


_AUDIT = (("created_at", TS), ("updated_at", TS))

SUBSCRIBER = TableSpec(
    "subscriber",
    _schema(
        ("id", BIGINT),
        ("months_in_service", INT),
        ("unique_subs", INT),
        ("active_subs", INT),
        ("service_area", TEXT),
        ("retention_calls", INT),
        ("retention_offers_accepted", INT),
        ("new_cellphone_user", BOOL),
        ("referrals_made_by_subscriber", INT),
        ("adjustments_to_credit_rating", INT),
        ("made_call_to_retention_team", BOOL),
        ("credit_rating", TEXT),
        *_AUDIT,
    ),
    required=("id",),
    # VARCHAR limits, in characters.
    text_limits={"service_area": 50, "credit_rating": 10},
    customer_col="id",
)

DEMOGRAPHICS = TableSpec(
    "demographics",
    _schema(
        ("id", BIGINT),
        ("customer_id", BIGINT),
        ("age_hh1", INT),
        ("age_hh2", INT),
        ("children_in_hh", INT),
        ("truck_owner", BOOL),
        ("rv_owner", BOOL),
        ("homeownership", TEXT),
        ("buys_via_mail_order", BOOL),
        ("responds_to_mail_offers", BOOL),
        ("opt_out_mailings", BOOL),
        ("non_us_travel", BOOL),
        ("owns_computer", BOOL),
        ("has_credit_card", BOOL),
        ("income_group", INT),
        ("owns_motorcycle", BOOL),
        ("prizm_code", TEXT),
        ("occupation", TEXT),
        ("marital_status", TEXT),
        *_AUDIT,
    ),
    required=("id", "customer_id"),
    # VARCHAR limits, in characters.
    text_limits={"homeownership": 20, "prizm_code": 50, "occupation": 50, "marital_status": 20},
)

DEVICE = TableSpec(
    "device",
    _schema(
        ("id", BIGINT),
        ("customer_id", BIGINT),
        ("handsets", INT),
        ("handset_models", INT),
        ("current_equipment_days", INT),
        ("handset_refurbished", BOOL),
        ("handset_web_capable", BOOL),
        ("handset_price", MONEY),
        ("activation_date", DATE),
        *_AUDIT,
    ),
    required=("id", "customer_id"),
    date_col="activation_date",
)

BILLING = TableSpec(
    "billing",
    _schema(
        ("id", BIGINT),
        ("customer_id", BIGINT),
        ("period_date", DATE),
        ("monthly_revenue", MONEY),
        ("total_recurring_charge", MONEY),
        ("perc_change_revenues", PERCENT),
        *_AUDIT,
    ),
    required=("id", "customer_id", "period_date"),
    date_col="period_date",
)

USAGE_MINUTES = TableSpec(
    "usage_minutes",
    _schema(
        ("id", BIGINT),
        ("customer_id", BIGINT),
        ("period_date", DATE),
        ("monthly_minutes", INT),
        ("overage_minutes", INT),
        ("roaming_calls", INT),
        ("perc_change_minutes", PERCENT),
        *_AUDIT,
    ),
    required=("id", "customer_id", "period_date"),
    date_col="period_date",
)

CALL_DETAILS = TableSpec(
    "call_details",
    _schema(
        ("id", BIGINT),
        ("customer_id", BIGINT),
        ("period_date", DATE),
        ("dropped_calls", INT),
        ("blocked_calls", INT),
        ("unanswered_calls", INT),
        ("customer_care_calls", INT),
        ("three_way_calls", INT),
        ("received_calls", INT),
        ("outbound_calls", INT),
        ("inbound_calls", INT),
        ("peak_calls_in_out", INT),
        ("off_peak_calls_in_out", INT),
        ("dropped_blocked_calls", INT),
        ("call_forwarding_calls", INT),
        ("call_waiting_calls", INT),
        ("director_assisted_calls", INT),
        *_AUDIT,
    ),
    required=("id", "customer_id", "period_date"),
    date_col="period_date",
)

BILLING_LANDING = TableSpec(
    "billing_landing",
    _schema(
        ("line_id", BIGINT),
        ("feed_file", TEXT),
        ("received_at", TS),
        ("customer_id", TEXT),
        ("period_date", TEXT),
        ("monthly_revenue", TEXT),
        ("total_recurring_charge", TEXT),
        ("perc_change_revenues", TEXT),
        ("updated_at", TEXT),
    ),
    required=("line_id",),
    customer_col="customer_id",
)

DELETION_REQUESTS = TableSpec(
    "deletion_requests",
    _schema(
        ("request_id", BIGINT),
        ("customer_id", BIGINT),
        ("requested_at", TS),
        ("reason", TEXT),
    ),
    required=("request_id",),
)

EXPORT_LEDGER = TableSpec(
    "export_ledger",
    _schema(
        ("job", TEXT),
        ("run_ts", TS),
        ("path", TEXT),
        ("rows", BIGINT),
        ("cursor_in", TEXT),
        ("cursor_out", TEXT),
    ),
    required=("job", "run_ts"),
)

CANCELLATION = TableSpec(
    "cancellation",
    _schema(
        ("cancellation_id", BIGINT),
        ("customer_id", BIGINT),
        ("cancelled_on", DATE),
        ("reason", TEXT),
        ("recorded_at", TS),
    ),
    required=("cancellation_id",),
)

TABLE_EXTRACTS = TableSpec(
    "table_extracts",
    _schema(
        ("line_id", BIGINT),
        ("extract_file", TEXT),
        ("received_at", TS),
        ("table_name", TEXT),
        ("line", TEXT),
    ),
    required=("line_id",),
)

# The six source tables, parent first.
SOURCE_TABLES: tuple[TableSpec, ...] = (
    SUBSCRIBER,
    DEMOGRAPHICS,
    DEVICE,
    BILLING,
    USAGE_MINUTES,
    CALL_DETAILS,
)
CHILD_TABLES = SOURCE_TABLES[1:]
# Tables whose latest rows per customer feed the export.
HISTORY_TABLES = (DEVICE, BILLING, USAGE_MINUTES, CALL_DETAILS)
# Tables with one row per customer and billing month.
PERIOD_TABLES = (BILLING, USAGE_MINUTES, CALL_DETAILS)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in (*SOURCE_TABLES, BILLING_LANDING, DELETION_REQUESTS, EXPORT_LEDGER, CANCELLATION, TABLE_EXTRACTS)
}

# Export features of each history table: (source column, feature name), in the order the
# history snapshot carries them.
BILLING_FEATURES = (
    ("monthly_revenue", "MonthlyRevenue"),
    ("total_recurring_charge", "TotalRecurringCharge"),
    ("perc_change_revenues", "PercChangeRevenues"),
)
USAGE_FEATURES = (
    ("monthly_minutes", "MonthlyMinutes"),
    ("overage_minutes", "OverageMinutes"),
    ("roaming_calls", "RoamingCalls"),
    ("perc_change_minutes", "PercChangeMinutes"),
    ("updated_at", "updated_at"),
)
CALL_FEATURES = (
    ("director_assisted_calls", "DirectorAssistedCalls"),
    ("dropped_calls", "DroppedCalls"),
    ("blocked_calls", "BlockedCalls"),
    ("unanswered_calls", "UnansweredCalls"),
    ("customer_care_calls", "CustomerCareCalls"),
    ("three_way_calls", "ThreewayCalls"),
    ("received_calls", "ReceivedCalls"),
    ("outbound_calls", "OutboundCalls"),
    ("inbound_calls", "InboundCalls"),
    ("peak_calls_in_out", "PeakCallsInOut"),
    ("off_peak_calls_in_out", "OffPeakCallsInOut"),
    ("dropped_blocked_calls", "DroppedBlockedCalls"),
    ("call_forwarding_calls", "CallForwardingCalls"),
    ("call_waiting_calls", "CallWaitingCalls"),
)
DEVICE_FEATURES = (
    ("handsets", "Handsets"),
    ("handset_models", "HandsetModels"),
    ("current_equipment_days", "CurrentEquipmentDays"),
    ("handset_refurbished", "HandsetRefurbished"),
    ("handset_web_capable", "HandsetWebCapable"),
    ("handset_price", "HandsetPrice"),
)
SNAPSHOT_FEATURES = {
    "billing": BILLING_FEATURES,
    "usage_minutes": USAGE_FEATURES,
    "call_details": CALL_FEATURES,
    "device": DEVICE_FEATURES,
}

# The wide feature table, in export order: (feature name, source table, source column).
# "updated_at" (the usage row's update time) is the cursor column and is dropped from exports;
# NotNewCellphoneUser is the negation of new_cellphone_user.
FEATURE_LAYOUT: tuple[tuple[str, str, str], ...] = (
    ("MonthlyRevenue", "billing", "monthly_revenue"),
    ("MonthlyMinutes", "usage_minutes", "monthly_minutes"),
    ("TotalRecurringCharge", "billing", "total_recurring_charge"),
    ("DirectorAssistedCalls", "call_details", "director_assisted_calls"),
    ("OverageMinutes", "usage_minutes", "overage_minutes"),
    ("RoamingCalls", "usage_minutes", "roaming_calls"),
    ("PercChangeMinutes", "usage_minutes", "perc_change_minutes"),
    ("PercChangeRevenues", "billing", "perc_change_revenues"),
    ("DroppedCalls", "call_details", "dropped_calls"),
    ("BlockedCalls", "call_details", "blocked_calls"),
    ("UnansweredCalls", "call_details", "unanswered_calls"),
    ("CustomerCareCalls", "call_details", "customer_care_calls"),
    ("ThreewayCalls", "call_details", "three_way_calls"),
    ("ReceivedCalls", "call_details", "received_calls"),
    ("OutboundCalls", "call_details", "outbound_calls"),
    ("InboundCalls", "call_details", "inbound_calls"),
    ("PeakCallsInOut", "call_details", "peak_calls_in_out"),
    ("OffPeakCallsInOut", "call_details", "off_peak_calls_in_out"),
    ("DroppedBlockedCalls", "call_details", "dropped_blocked_calls"),
    ("CallForwardingCalls", "call_details", "call_forwarding_calls"),
    ("CallWaitingCalls", "call_details", "call_waiting_calls"),
    ("updated_at", "usage_minutes", "updated_at"),
    ("MonthsInService", "subscriber", "months_in_service"),
    ("UniqueSubs", "subscriber", "unique_subs"),
    ("ActiveSubs", "subscriber", "active_subs"),
    ("ServiceArea", "subscriber", "service_area"),
    ("Handsets", "device", "handsets"),
    ("HandsetModels", "device", "handset_models"),
    ("CurrentEquipmentDays", "device", "current_equipment_days"),
    ("AgeHH1", "demographics", "age_hh1"),
    ("AgeHH2", "demographics", "age_hh2"),
    ("ChildrenInHH", "demographics", "children_in_hh"),
    ("HandsetRefurbished", "device", "handset_refurbished"),
    ("HandsetWebCapable", "device", "handset_web_capable"),
    ("TruckOwner", "demographics", "truck_owner"),
    ("RVOwner", "demographics", "rv_owner"),
    ("Homeownership", "demographics", "homeownership"),
    ("BuysViaMailOrder", "demographics", "buys_via_mail_order"),
    ("RespondsToMailOffers", "demographics", "responds_to_mail_offers"),
    ("OptOutMailings", "demographics", "opt_out_mailings"),
    ("NonUSTravel", "demographics", "non_us_travel"),
    ("OwnsComputer", "demographics", "owns_computer"),
    ("HasCreditCard", "demographics", "has_credit_card"),
    ("RetentionCalls", "subscriber", "retention_calls"),
    ("RetentionOffersAccepted", "subscriber", "retention_offers_accepted"),
    ("NewCellphoneUser", "subscriber", "new_cellphone_user"),
    ("NotNewCellphoneUser", "subscriber", "new_cellphone_user"),
    ("ReferralsMadeBySubscriber", "subscriber", "referrals_made_by_subscriber"),
    ("IncomeGroup", "demographics", "income_group"),
    ("OwnsMotorcycle", "demographics", "owns_motorcycle"),
    ("AdjustmentsToCreditRating", "subscriber", "adjustments_to_credit_rating"),
    ("HandsetPrice", "device", "handset_price"),
    ("MadeCallToRetentionTeam", "subscriber", "made_call_to_retention_team"),
    ("CreditRating", "subscriber", "credit_rating"),
    ("PrizmCode", "demographics", "prizm_code"),
    ("Occupation", "demographics", "occupation"),
    ("MaritalStatus", "demographics", "marital_status"),
)

CURSOR_COLUMN = "updated_at"
FEATURE_NAMES = tuple(n for n, _, _ in FEATURE_LAYOUT)
EXPORT_COLUMNS = tuple(n for n in FEATURE_NAMES if n != CURSOR_COLUMN)

LEDGER_SCHEMA = EXPORT_LEDGER.schema
INCREMENTAL_JOB = "training_records"
FULL_JOB = "training_records_full"
