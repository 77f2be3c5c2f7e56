"""Entity definitions for the shop's five collections: schemas, target tables and upsert rules."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from docmart.functions.exact_json import VALUE_SCHEMA

TEXT = StringType()
TIME = TimestampType()
TEXT_LIST = ArrayType(TEXT)

# Categorical values written by the shop's applications.
DEVICES = ("mobile", "desktop", "tablet", "other")
ACTIONS = ("login", "view_product", "add_to_cart", "purchase", "logout")
EVENT_TYPES = ("click", "scroll", "view", "purchase", "search")
OPEN_STATUSES = ("open", "pending")
FINISHED_STATUSES = ("closed", "resolved")
ISSUE_TYPES = ("payment", "technical", "shipping", "return", "account")
MODERATION_STATUSES = ("pending", "approved", "rejected", "flagged")
WAITING_STATUSES = ("pending", "flagged")
REVIEW_FLAGS = ("contains_images", "profanity", "spam")

DEVICE_FLAGS = tuple(f"device_{device}" for device in DEVICES)

# Maximum length of a key or code, in code points, under the strict table definitions.
MAX_CODE_LENGTH = 50
# Non-key columns that have the same length limit in a relational database.
CODE_COLUMNS = (
    "user_id",
    "product_id",
    "event_type",
    "status",
    "issue_type",
    "moderation_status",
)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """Mapping from a source document collection to a keyed warehouse table.

    Attributes:
        collection: Collection name in the document store.
        dataset: Name of the extracted dataset on disk.
        table: Target warehouse table.
        key: Primary key column of the target table.
        time_field: Field that holds the document's timestamp.
        fields: Schema of the source documents.
        columns: Schema of the target table.
        updated: Columns overwritten on upsert; the others keep their first value.
        required: Non-key fields that must not be null under the strict table definition.
        payload: Column stored as JSON in a relational database, if any.
    """

    collection: str
    dataset: str = field(repr=False)
    table: str = field(repr=False)
    key: str = field(repr=False)
    time_field: str = field(repr=False)
    fields: StructType = field(repr=False)
    columns: StructType = field(repr=False)
    updated: tuple[str, ...] = field(repr=False)
    required: tuple[str, ...] = field(repr=False)
    payload: str | None = field(default=None, repr=False)

    @property
    def document_schema(self) -> StructType:
        """Schema of an extracted document: arrival sequence number, source object id, then its fields."""
        return StructType(
            make_schema(seq=LongType(), object_id=TEXT).fields + self.fields.fields
        )

    @property
    def time_fields(self) -> list[str]:
        return [column.name for column in self.fields if column.dataType == TIME]

    def with_any_payload(self) -> Entity:
        """Return a copy that accepts an arbitrary JSON payload and stores it in the table as JSON text."""

        def with_payload_type(schema: StructType, data_type: DataType) -> StructType:
            return make_schema(
                **{
                    c.name: data_type if c.name == self.payload else c.dataType
                    for c in schema
                }
            )

        return replace(
            self,
            fields=with_payload_type(self.fields, VALUE_SCHEMA),
            columns=with_payload_type(self.columns, TEXT),
        )


SESSIONS = Entity(
    collection="UserSessions",
    dataset="session_docs",
    table="user_sessions",
    key="session_id",
    time_field="start_time",
    fields=make_schema(
        session_id=TEXT,
        user_id=TEXT,
        start_time=TIME,
        end_time=TIME,
        pages_visited=TEXT_LIST,
        device=TEXT,
        actions=TEXT_LIST,
    ),
    columns=make_schema(
        session_id=TEXT,
        user_id=TEXT,
        start_time=TIME,
        end_time=TIME,
        pages_visited=TEXT_LIST,
        **dict.fromkeys(DEVICE_FLAGS, BooleanType()),
        actions=TEXT_LIST,
    ),
    updated=("user_id", "end_time", "pages_visited", "actions"),
    required=("user_id", "start_time", "end_time"),
)

_EVENT_SCHEMA = make_schema(
    event_id=TEXT, timestamp=TIME, event_type=TEXT, details=TEXT
)
EVENTS = Entity(
    collection="EventLogs",
    dataset="event_docs",
    table="event_logs",
    key="event_id",
    time_field="timestamp",
    fields=_EVENT_SCHEMA,
    columns=_EVENT_SCHEMA,
    updated=("timestamp", "details"),
    required=("timestamp", "event_type"),
    payload="details",
)

_TICKET_SCHEMA = make_schema(
    ticket_id=TEXT,
    user_id=TEXT,
    status=TEXT,
    issue_type=TEXT,
    messages=ArrayType(make_schema(sender=TEXT, message=TEXT, timestamp=TEXT)),
    created_at=TIME,
    updated_at=TIME,
)
TICKETS = Entity(
    collection="SupportTickets",
    dataset="ticket_docs",
    table="support_tickets",
    key="ticket_id",
    time_field="created_at",
    fields=_TICKET_SCHEMA,
    columns=_TICKET_SCHEMA,
    updated=("status", "messages", "updated_at"),
    required=("user_id", "status", "issue_type", "created_at", "updated_at"),
    payload="messages",
)

_RECOMMENDATION_SCHEMA = make_schema(
    user_id=TEXT, recommended_products=TEXT_LIST, last_updated=TIME
)
RECOMMENDATIONS = Entity(
    collection="UserRecommendations",
    dataset="recommendation_docs",
    table="user_recommendations",
    key="user_id",
    time_field="last_updated",
    fields=_RECOMMENDATION_SCHEMA,
    columns=_RECOMMENDATION_SCHEMA,
    updated=("recommended_products", "last_updated"),
    required=("last_updated",),
    payload="recommended_products",
)


def _make_review_schema(rating: DataType) -> StructType:
    return make_schema(
        review_id=TEXT,
        user_id=TEXT,
        product_id=TEXT,
        review_text=TEXT,
        rating=rating,
        moderation_status=TEXT,
        flags=TEXT_LIST,
        submitted_at=TIME,
    )


REVIEWS = Entity(
    collection="ModerationQueue",
    dataset="review_docs",
    table="moderation_queue",
    key="review_id",
    time_field="submitted_at",
    fields=_make_review_schema(rating=TEXT),
    columns=_make_review_schema(rating=IntegerType()),
    updated=("moderation_status", "flags"),
    required=("user_id", "product_id", "moderation_status", "submitted_at"),
    payload="flags",
)

ENTITIES = (SESSIONS, EVENTS, TICKETS, RECOMMENDATIONS, REVIEWS)

AUDIT_LOG_TABLE = "transform_log"
AUDIT_LOG_SCHEMA = make_schema(
    log_id=LongType(),
    table_name=TEXT,
    rows_processed=LongType(),
    transformation_status=TEXT,
    executed_at=TIME,
)
