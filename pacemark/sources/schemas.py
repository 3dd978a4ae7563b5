"""Explicit schemas for all inputs. No schema is inferred from files or payloads."""

from dataclasses import dataclass

# Columns common to every record: sequence number within the feed, message key and arrival time.
ENVELOPE_COLUMNS = ("seq", "record_key", "arrival_ts")


@dataclass(frozen=True)
class Field:
    """A record field, mapping a table column to its member name in the JSON payload."""

    column: str
    member: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """A keyed log, stored as the typed table ``name`` and published as JSON to ``topic``."""

    name: str
    topic: str
    message_key: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> str:
        payload_ddl = ", ".join(f"{field.column} {field.type}" for field in self.fields)
        return f"seq bigint, record_key string, arrival_ts timestamp_ntz, {payload_ddl}"

    @property
    def columns(self) -> list[str]:
        return [*ENVELOPE_COLUMNS, *(field.column for field in self.fields)]

    @property
    def required(self) -> list[str]:
        return [field.column for field in self.fields if field.required]


@dataclass(frozen=True)
class InputTable:
    """An input table that is not one of the four feeds."""

    name: str
    schema: str


ENTITIES = Feed(
    name="entity_records",
    topic="entities",
    message_key="entity_id",
    fields=(
        Field("entity_id", "entityId", "string"),
        Field("entity_type", "entityType", "string"),
        Field("gender", "gender", "string"),
        Field("date_of_birth", "dateOfBirth", "date"),
    ),
)
POLICIES = Feed(
    name="policy_records",
    topic="policies",
    message_key="policy_id",
    fields=(
        Field("policy_id", "policyId", "string"),
        Field("effective_from", "effectiveFrom", "date"),
        Field("effective_to", "effectiveTo", "date"),
        Field("principal", "principal", "string"),
        Field("people", "people", "array<string>", required=True),
    ),
)
STEPS = Feed(
    name="step_records",
    topic="steps",
    message_key="entity_id",
    fields=(
        Field("entity_id", "entityId", "string"),
        Field("recorded_at", "dateOfRecording", "timestamp_ntz", required=True),
        Field("steps_count", "stepsCount", "int", required=True),
    ),
)
RULES = Feed(
    name="tier_records",
    topic="steps-points",
    message_key="record_key",
    fields=(
        Field("steps_from", "stepsFrom", "int", required=True),
        Field("steps_to", "stepsTo", "int", required=True),
        Field("points", "points", "int", required=True),
    ),
)
FEEDS = (ENTITIES, POLICIES, STEPS, RULES)

AWARDS_TOPIC = "activity-points"

MESSAGES = InputTable(
    "topic_messages",
    "seq bigint, topic string, record_key string, arrival_ts timestamp_ntz, payload string",
)

# The raw message table for each feed's topic.
TOPICS = {feed: InputTable(feed.topic, MESSAGES.schema) for feed in FEEDS}

# Step records from a partner's mobile app, and audit results for its users.
PARTNER_STEPS = InputTable("partner_step_records", STEPS.schema)
AUDITS = InputTable(
    "audit_records",
    "seq bigint, record_key string, arrival_ts timestamp_ntz, verdict string",
)

DRAFTS = InputTable(
    "tier_drafts",
    "seq bigint, draft_name string, record_key string, steps_from int, steps_to int, points int",
)
