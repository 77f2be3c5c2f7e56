"""Generate synthetic documents for load tests at any scale. Output is deterministic for a given seed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart import entities
from docmart.entities import EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS, Entity
from docmart.functions.draws import RandomDraws
from docmart.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    format_time,
    timestamp_or_now,
    add_micros,
)

# Document and user counts at scale factor 1.
DOCUMENTS_PER_UNIT = {
    SESSIONS: 100,
    EVENTS: 200,
    TICKETS: 50,
    RECOMMENDATIONS: 30,
    REVIEWS: 80,
}
USERS_PER_UNIT = 50

START_DATE = datetime(2024, 1, 1)
EVENT_PAGES = ("/home", "/products", "/cart", "/checkout")
REVIEW_TEXTS = (
    "Работает ровно так, как написано в описании.",
    "Цвет оказался темнее, чем на фотографии.",
    "Доставили быстро, упаковка целая.",
    "Через неделю сломалась застёжка.",
)

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class _DocumentGenerator:
    """Builds column expressions for document fields from seeded per-row random values."""

    draws: RandomDraws
    users: int

    def key(self, prefix: str) -> Column:
        return F.format_string(f"{prefix}_%04d", self.draws.row_number)

    def user(self) -> Column:
        return F.concat(F.lit("user_"), self.draws.integer("user", 1, self.users))

    def product(self, name: str) -> Column:
        return F.concat(F.lit("prod_"), self.draws.integer(name, 100, 999))

    def hour_in_month(self, latest_hour: int = 23) -> Column:
        offset = (
            self.draws.integer("day", 0, 30) * MICROS_PER_DAY
            + self.draws.integer("hour", 0, latest_hour) * MICROS_PER_HOUR
        )
        return add_micros(timestamp_or_now(START_DATE), offset)

    def session(self) -> dict[str, Column]:
        start_time = self.hour_in_month()
        product_page = F.concat(
            F.lit("/products/"), self.draws.integer("product", 1, 100)
        )
        funnel = F.array(
            F.lit("/home"),
            F.lit("/products"),
            product_page,
            F.lit("/cart"),
            F.lit("/checkout"),
        )
        return {
            "session_id": self.key("sess"),
            "user_id": self.user(),
            "start_time": start_time,
            "end_time": add_micros(
                start_time, self.draws.integer("minutes", 5, 120) * MICROS_PER_MINUTE
            ),
            "pages_visited": self.draws.beginning_of("pages", funnel, 2, 5),
            "device": self.draws.one_of("device", entities.DEVICES),
            "actions": self.draws.some_of("actions", entities.ACTIONS, 2, 5),
        }

    def event(self) -> dict[str, Column]:
        return {
            "event_id": self.key("evt"),
            "timestamp": self.hour_in_month(),
            "event_type": self.draws.one_of("type", entities.EVENT_TYPES),
            "details": self.draws.one_of("page", EVENT_PAGES),
        }

    def ticket(self) -> dict[str, Column]:
        def build_message(sender: str, text: str, sent_at: Column) -> Column:
            return F.struct(F.lit(sender), F.lit(text), format_time(sent_at))

        created_at = self.hour_in_month(latest_hour=12)
        replied_at = add_micros(
            created_at, self.draws.integer("wait", 1, 48) * MICROS_PER_HOUR
        )
        return {
            "ticket_id": self.key("ticket"),
            "user_id": self.user(),
            "status": self.draws.one_of(
                "status", entities.OPEN_STATUSES + entities.FINISHED_STATUSES
            ),
            "issue_type": self.draws.one_of("issue", entities.ISSUE_TYPES),
            "messages": F.array(
                build_message("user", "Где моя посылка?", created_at),
                build_message("support", "Уже ищем её на складе.", replied_at),
            ),
            "created_at": created_at,
            "updated_at": replied_at,
        }

    def recommendation(self) -> dict[str, Column]:
        products = F.array(*[self.product(f"product {index}") for index in range(5)])
        return {
            "user_id": self.user(),
            "recommended_products": self.draws.beginning_of("products", products, 1, 5),
            "last_updated": add_micros(
                timestamp_or_now(START_DATE),
                self.draws.integer("hour", 0, 168) * MICROS_PER_HOUR,
            ),
        }

    def review(self) -> dict[str, Column]:
        return {
            "review_id": self.key("rev"),
            "user_id": self.user(),
            "product_id": self.product("product"),
            "review_text": self.draws.one_of("text", REVIEW_TEXTS),
            "rating": self.draws.integer("rating", 1, 5),
            "moderation_status": self.draws.one_of(
                "status", entities.MODERATION_STATUSES
            ),
            "flags": self.draws.some_of("flags", entities.REVIEW_FLAGS, 0, 2),
            "submitted_at": self.hour_in_month(),
        }


_FIELD_GENERATORS = {
    SESSIONS: _DocumentGenerator.session,
    EVENTS: _DocumentGenerator.event,
    TICKETS: _DocumentGenerator.ticket,
    RECOMMENDATIONS: _DocumentGenerator.recommendation,
    REVIEWS: _DocumentGenerator.review,
}


def generate_documents(
    spark: SparkSession,
    entity: Entity,
    count: int,
    seed: int = 0,
    users: int = USERS_PER_UNIT,
    first_seq: int = 0,
) -> DataFrame:
    """Generate ``count`` documents for one collection. Keys are numbered from 0 and ``seq`` from ``first_seq``."""
    row_id = F.col("id")
    field_exprs = _FIELD_GENERATORS[entity](
        _DocumentGenerator(RandomDraws(f"{seed} {entity.collection}", row_id), users)
    )
    field_exprs |= {
        "seq": row_id + first_seq,
        "object_id": F.lpad(F.lower(F.hex(row_id + first_seq)), 24, "0"),
    }
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(0, count, numPartitions=num_partitions).select(
        [
            field_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in entity.document_schema
        ]
    )
