"""Common table expressions (CTEs) shared by the queries' SQL statements, in the DuckDB dialect.

Balances are computed with recursive CTEs that advance every account by one row per iteration, because doubles must
be added in exactly the same order as in the ledger.
"""

VALID_COMMANDS_CTE = """
usable AS (
    SELECT DISTINCT ON (seq) seq, account_no, ts, command, if(command = 'get_balance', NULL, amount) AS amount
    FROM commands
    WHERE account_no IS NOT NULL
      AND (command = 'get_balance' OR (command IN ('deposit', 'withdraw') AND isfinite(amount))))"""

EMPTY_STATES_SUBQUERY = "(SELECT '' AS account_no, 0::DOUBLE AS balance, 0 AS seq_no, 0 AS journal_seq WHERE false)"


def build_ledger_cte(
    name: str,
    source: str = "usable",
    order: str = "seq",
    states: str = EMPTY_STATES_SUBQUERY,
) -> str:
    """Build the CTE ``name``, which applies the commands in ``source`` to the initial ``states`` in ``order``."""
    return f"""
{name}_queue AS MATERIALIZED (
    SELECT c.*, row_number() OVER (PARTITION BY account_no ORDER BY {order}) AS turn,
           coalesce(s.balance, 0) AS first_balance, coalesce(s.seq_no, 0) AS first_seq_no,
           coalesce(s.journal_seq, 0) AS first_journal_seq
    FROM {source} c LEFT JOIN {states} s USING (account_no)),
{name}_steps AS (
    SELECT account_no, 0::BIGINT AS turn, first_balance AS balance_before, first_balance AS balance
    FROM {name}_queue WHERE turn = 1
    UNION ALL
    SELECT q.account_no, q.turn, s.balance,
           CASE WHEN command = 'deposit' THEN s.balance + amount
                WHEN command = 'withdraw' AND amount <= s.balance THEN s.balance - amount ELSE s.balance END
    FROM {name}_steps s JOIN {name}_queue q ON q.account_no = s.account_no AND q.turn = s.turn + 1),
{name} AS MATERIALIZED (
    SELECT seq, account_no, ts, amount, balance_before, balance, first_journal_seq + turn AS journal_seq,
           CASE WHEN command = 'deposit' THEN 'credited' WHEN command = 'get_balance' THEN 'balance'
                WHEN amount <= balance_before THEN 'debited' ELSE 'declined' END AS kind,
           first_seq_no + count(amount) OVER (PARTITION BY account_no ORDER BY turn) AS seq_no
    FROM {name}_queue JOIN {name}_steps USING (account_no, turn))"""


LEDGER_CTE = f"{VALID_COMMANDS_CTE}, {build_ledger_cte('ledger')}"

STORED_EVENTS_CTE = """
stored AS (
    SELECT DISTINCT ON (account_no, journal_seq) *, kind IN ('credited', 'debited', 'declined') AS is_transaction,
           if(isfinite(amount), amount, 0) AS money
    FROM journal)"""


def build_latest_snapshot_cte(name: str, condition: str = "true") -> str:
    """Build the CTE ``name``, which selects each account's latest snapshot among those matching ``condition``."""
    return f"""
{name} AS (
    SELECT * REPLACE (if(isfinite(balance), balance, 0) AS balance) FROM snapshots WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY journal_seq DESC, saved_at DESC) = 1)"""


def replayed(source: str, states: str = EMPTY_STATES_SUBQUERY) -> str:
    """Build the ``replayed`` CTE, which replays ``source`` events onto ``states`` with before and after balances."""
    return f"""
replay_queue AS MATERIALIZED (
    SELECT e.*, row_number() OVER w AS event_no, coalesce(s.balance, 0) AS first_balance,
           coalesce(s.seq_no, 0) + count(*) FILTER (is_transaction) OVER w AS seq_no
    FROM {source} e LEFT JOIN {states} s USING (account_no)
    WINDOW w AS (PARTITION BY account_no ORDER BY e.journal_seq)),
replay_steps AS (
    SELECT account_no, 0::BIGINT AS event_no, first_balance AS balance_before, first_balance AS balance
    FROM replay_queue WHERE event_no = 1
    UNION ALL
    SELECT q.account_no, q.event_no, s.balance,
           CASE kind WHEN 'credited' THEN s.balance + money WHEN 'debited' THEN s.balance - money ELSE s.balance END
    FROM replay_steps s JOIN replay_queue q ON q.account_no = s.account_no AND q.event_no = s.event_no + 1),
replayed AS (SELECT * FROM replay_queue JOIN replay_steps USING (account_no, event_no))"""


EVENTS_AFTER_SNAPSHOT_CTE = f"""{STORED_EVENTS_CTE}, {build_latest_snapshot_cte("saved")},
later AS (
    SELECT e.* FROM stored e LEFT JOIN saved s USING (account_no) WHERE e.journal_seq > coalesce(s.journal_seq, 0))"""

RECOVERED_STATES_CTE = f"""{EVENTS_AFTER_SNAPSHOT_CTE}, {replayed("later", "saved")},
recovered AS MATERIALIZED (
    SELECT account_no, coalesce(r.balance, s.balance, 0) AS balance, coalesce(r.seq_no, s.seq_no, 0) AS seq_no,
           coalesce(r.journal_seq, s.journal_seq, 0) AS journal_seq, coalesce(r.event_no, 0) AS replayed,
           s.journal_seq IS NOT NULL AS from_snapshot
    FROM (SELECT account_no FROM journal UNION SELECT account_no FROM snapshots)
    LEFT JOIN saved s USING (account_no)
    LEFT JOIN (FROM replayed QUALIFY event_no = max(event_no) OVER (PARTITION BY account_no)) r USING (account_no))"""

PARSED_IDS_CTE = r"""
split_bodies AS (
    SELECT DISTINCT *, if(rtrim(body, chr(10)) = '', [], string_split(rtrim(body, chr(10)), chr(10))) AS lines
    FROM id_responses),
answers AS (
    SELECT *, len(list_filter(lines, lambda line: NOT regexp_full_match(line, '[+-]?[0-9]+')
                                                  OR try_cast(line AS INTEGER) IS NULL)) > 0 AS has_bad_line
    FROM split_bodies),
parsed_ids AS MATERIALIZED (
    SELECT request_no, batch_no, id_type, (generate_subscripts(lines, 1) - 1)::INTEGER AS line_no,
           try_cast(unnest(lines) AS INTEGER) AS id_value
    FROM answers WHERE http_status = 200 AND NOT has_bad_line)"""


def zipped(name: str, entities_sql: str, ids_sql: str, on: str, per: str = "") -> str:
    """Build the CTE ``name``, which joins entities to IDs by position (``on``) and keeps each entity's last match."""
    return f"""
{name} AS MATERIALIZED (
    SELECT e.pos AS entity_pos, {per} e.entity_type, entity_id, entity_name, id_value, id_type
    FROM ({entities_sql}) e JOIN ({ids_sql}) i USING ({on})
    QUALIFY e.pos = max(e.pos) OVER (PARTITION BY {per} e.entity_type, entity_id, entity_name))"""


def utc_day(ts: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"(({ts}) AT TIME ZONE 'UTC')::DATE"


def total(amount: str, condition: str = "true") -> str:
    """Return a SQL expression that sums the amounts matching ``condition``, rounded to 6 decimals (0 if none match)."""
    return f"coalesce(round(fsum({amount}) FILTER ({condition}), 6), 0)"


def key_hash(text: str) -> str:
    """Return SQL for the JVM's ``String.hashCode``: 31 * h + unit over UTF-16 code units, as a signed 32-bit int."""
    code_points = f"list_transform(range(1, length({text}) + 1), lambda i: unicode({text}[i])::BIGINT)"
    surrogates = "[55296 + (c - 65536) // 1024, 56320 + c % 1024]"
    code_units = f"flatten(list_transform({code_points}, lambda c: if(c < 65536, [c], {surrogates})))"
    unsigned_hash = f"list_reduce([0::BIGINT] || {code_units}, lambda h, unit: (31 * h + unit) % 4294967296)"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)::INTEGER"
