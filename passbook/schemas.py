"""Explicit schemas for the input tables and for outputs shared by several jobs. The library never infers a schema."""

# Decoded account commands. ``seq`` is the arrival order; ``ts`` comes from the sender's clock.
COMMANDS = "seq bigint, account_no string, ts timestamp, command string, amount double"

# Raw user-entered commands, before validation.
RAW_COMMANDS = (
    "seq bigint, ts timestamp, menu_option string, account_no string, amount string"
)

# Records of the partitioned message log. The two partition columns come last, where Spark puts them.
COMMAND_LOG = "log_offset bigint, record_key binary, record_value binary, record_ts timestamp, topic string, log_partition int"

# Publish acknowledgements: one row each time a consumer published a record's event.
PUBLISH_ACKS = "ack_id bigint, topic string, log_partition int, log_offset bigint, acked_at timestamp, worker string"

# Offsets committed by consumer groups. ``next_offset`` is the first unread offset.
OFFSET_COMMITS = "commit_id bigint, group_id string, topic string, log_partition int, next_offset bigint, committed_at timestamp"

# Persisted events from processed commands. ``journal_seq`` is the 1-based sequence number within the account.
JOURNAL = "account_no string, journal_seq bigint, ts timestamp, kind string, amount double, stated_balance double"

# Account state snapshots. ``seq_no`` counts transactions; ``history`` lists them, newest first.
SNAPSHOTS = (
    "account_no string, journal_seq bigint, saved_at timestamp, seq_no bigint, balance double, "
    "history array<struct<ts: timestamp, kind: string, amount: double>>"
)

# Alerts sent to every active account.
ALERTS = "alert_id bigint, ts timestamp, msg string"

# Markets and selections listed for ID assignment. ``pos`` is the position in the list.
ENTITIES = "pos bigint, run_id bigint, entity_id bigint, entity_name string, entity_type string"

# Requests for ``n`` IDs, and the ID service's responses, one per batch.
ID_REQUESTS = (
    "request_no bigint, run_id bigint, id_type string, n int, requested_at timestamp"
)
ID_RESPONSES = "request_no bigint, id_type string, batch_no int, http_status int, body string, received_at timestamp"

# Preallocated IDs. ``pos`` is the position in the list.
RESERVED_IDS = "pos bigint, id_value int, id_type string"

BY_TABLE = {
    "commands": COMMANDS,
    "raw_commands": RAW_COMMANDS,
    "command_log": COMMAND_LOG,
    "publish_acks": PUBLISH_ACKS,
    "offset_commits": OFFSET_COMMITS,
    "journal": JOURNAL,
    "snapshots": SNAPSHOTS,
    "alerts": ALERTS,
    "entities": ENTITIES,
    "id_requests": ID_REQUESTS,
    "id_responses": ID_RESPONSES,
    "reserved_ids": RESERVED_IDS,
}

# Account state: the balance and the number of transactions and events applied so far.
STATES = "account_no string, balance double, seq_no bigint, journal_seq bigint"

# Ledger events with the resulting account state, keyed by their command's ``seq`` or by their log record.
_EVENT_FIELDS = "account_no string, ts timestamp, kind string, amount double, balance double, seq_no bigint, journal_seq bigint"
EVENTS = f"seq bigint, {_EVENT_FIELDS}"
LOG_EVENTS = f"topic string, log_partition int, log_offset bigint, {_EVENT_FIELDS}"

# An entity as listed in a single run.
LISTED_ENTITY = "entity_pos bigint, run_id bigint, entity_type string, entity_id bigint, entity_name string"

# Key columns for a log partition, a log record, a journal event and an entity.
PARTITION_KEY = ("topic", "log_partition")
RECORD_KEY = ("topic", "log_partition", "log_offset")
EVENT_KEY = ("account_no", "journal_seq")
ENTITY_KEY = ("entity_type", "entity_id", "entity_name")
