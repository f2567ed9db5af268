"""Default settings for the ledger deployment. Each can be overridden through job and operator parameters."""

# Account command topic, its partition count and its consumer group.
TOPIC = "account-commands"
LOG_PARTITIONS = 5
GROUP = "ledger-main"

# Modulus of the signed account buckets.
ACCOUNT_BUCKETS = 30

# Snapshot an account's state whenever its transaction count is a multiple of this value.
SNAPSHOT_INTERVAL = 10

# How long an account stays active after the command that activated it.
ACTIVITY_WINDOW_SECONDS = 60

# Timeouts for publishing a record's event and for completing all ID requests in a run.
PUBLISH_TIMEOUT_SECONDS = 5
ID_DEADLINE_SECONDS = 5

# ID service limits: at most 8 IDs per call, in the range 1 to 30,000, over at most 5 connections.
ID_BATCH_SIZE = 8
MAX_SERVICE_ID = 30_000
ID_CONNECTIONS = 5

# Persistence ID prefixes for the two ledgers, prepended to the account number.
LEDGER_PREFIX = "classic-acc-"
DEPOSIT_ONLY_PREFIX = "typed-account-"

SEED = 42
