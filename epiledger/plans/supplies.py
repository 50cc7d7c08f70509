"""Supply-topic and offset jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiledger.operators import decode as D
from epiledger.operators import offsets as O
from epiledger.operators import supplies as S
from epiledger.operators import views as V
from epiledger.operators.waits import supply_demand_waits as supply_waits
from epiledger.sources.tables import read_table

SUPPLY_TOPIC = "supply_messages"
BALANCE_GROUP = "relief-balance"
AUDIT_GROUP = "relief-audit"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SUPPLY_TOPIC)


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_commits")


def decode_supply_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted supply movements, one per distinct message."""
    return D.decode_supply_messages(_messages(spark, base_dir))


def supply_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supply messages that are not valid movements, with the reason."""
    return D.supply_message_rejects(_messages(spark, base_dir))


def signed_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct movement spread into signed buckets and a stock change."""
    return S.signed_movements(D.decode_supply_messages(_messages(spark, base_dir))).drop("timestamp")


def _signed(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.signed_movements(D.decode_supply_messages(_messages(spark, base_dir)))


def supply_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-item totals of the five buckets and the stock."""
    return S.supply_balance(_signed(spark, base_dir))


def supply_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item balances with the dashboard's labels."""
    return V.supply_view(supply_balance(spark, base_dir))


def supply_deficit_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items below zero stock, most short first."""
    return S.supply_deficit_items(supply_balance(spark, base_dir))


def supply_daily_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and quantity of each movement kind per item and local day."""
    return S.supply_daily_movements(D.decode_supply_messages(_messages(spark, base_dir)))


def supply_balance_by_interval(spark: SparkSession, base_dir: str, seconds: int = 10) -> DataFrame:
    """Each item's cumulative totals at the end of each 10-second interval it moved in."""
    return S.supply_balance_by_interval(_signed(spark, base_dir), seconds)


def supply_first_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item, the first 10-second interval at whose end its stock was below zero."""
    return S.supply_first_shortfall(supply_balance_by_interval(spark, base_dir))


def offset_ledger(spark: SparkSession, base_dir: str, groupid: str = BALANCE_GROUP) -> DataFrame:
    """Next offset to read per supply partition after consuming everything."""
    return O.offset_ledger(_messages(spark, base_dir), groupid)


def latest_committed_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored position of every group on every partition."""
    return O.latest_committed_offsets(_commits(spark, base_dir))


def resume_from_offsets(spark: SparkSession, base_dir: str, groupid: str = AUDIT_GROUP) -> DataFrame:
    """Supply messages the group has not consumed yet."""
    return O.resume_from_offsets(_messages(spark, base_dir), _commits(spark, base_dir), groupid)


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each group's stored position trails each partition's end."""
    return O.consumer_lag(_messages(spark, base_dir), _commits(spark, base_dir))


def pending_supply_changes(spark: SparkSession, base_dir: str, groupid: str = AUDIT_GROUP) -> DataFrame:
    """Per item, the signed change a restarted group still has to apply."""
    unread = resume_from_offsets(spark, base_dir, groupid)
    return S.supply_balance(S.signed_movements(D.movements(unread)))


def supply_replay_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each consumer group counted twice after its stored position moved back, per item."""
    return S.supply_replay_corrections(O.in_ranges(_signed(spark, base_dir), O.repeated_ranges(_commits(spark, base_dir))))


def supply_demand_waits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long every request for an item waited for stock, and which still wait."""
    return supply_waits(D.decode_supply_messages(_messages(spark, base_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their names.

# Every distinct supply message, parsed, with its reject reason (null when valid).
SUPPLY_PARSE_SQL = (
    "sup_msg AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", key, value, "
    "CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt "
    "FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM supply_messages)), "
    "sup_obj AS (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj "
    "FROM sup_msg), "
    "sup_raw AS (SELECT *, CASE WHEN is_obj THEN json_type(txt, '$.name') END AS name_type, "
    "CASE WHEN is_obj THEN json_extract_string(txt, '$.name') END AS name, "
    "CASE WHEN is_obj THEN json_extract_string(txt, '$.from') END AS kind, "
    "CASE WHEN is_obj THEN json_extract_string(txt, '$.count') END AS count_raw FROM sup_obj), "
    "sup_parsed AS (SELECT *, CASE WHEN txt IS NULL OR length(txt) = 0 THEN 'null' "
    "WHEN NOT is_obj THEN 'not_json' "
    "WHEN name_type IS DISTINCT FROM 'VARCHAR' THEN 'no_name' "
    "WHEN kind IS NULL OR kind NOT IN ('采购', '下拨', '捐赠', '消耗', '需求') THEN 'bad_kind' "
    "WHEN count_raw IS NULL OR NOT regexp_full_match(count_raw, '-?[0-9]+') "
    "OR TRY_CAST(count_raw AS BIGINT) IS NULL THEN 'bad_count' END AS reason FROM sup_raw), "
    "moves AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", name, kind, "
    "CAST(count_raw AS BIGINT) AS quantity FROM sup_parsed WHERE reason IS NULL), "
    "signed AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", name, "
    "CASE WHEN kind = '采购' THEN quantity ELSE 0 END AS cg, "
    "CASE WHEN kind = '下拨' THEN quantity ELSE 0 END AS xb, "
    "CASE WHEN kind = '捐赠' THEN quantity ELSE 0 END AS jz, "
    "CASE WHEN kind = '消耗' THEN -quantity ELSE 0 END AS xh, "
    "CASE WHEN kind = '需求' THEN -quantity ELSE 0 END AS xq FROM moves), "
    "signed_kc AS (SELECT *, cg + xb + jz + xh + xq AS kc FROM signed), "
    "balance AS (SELECT name, CAST(sum(cg) AS BIGINT) AS cg, CAST(sum(xb) AS BIGINT) AS xb, "
    "CAST(sum(jz) AS BIGINT) AS jz, CAST(sum(xh) AS BIGINT) AS xh, CAST(sum(xq) AS BIGINT) AS xq, "
    "CAST(sum(kc) AS BIGINT) AS kc FROM signed_kc GROUP BY name)"
)

# Each consumer group's newest commit per partition.
LATEST_COMMITS_SQL = (
    "commits AS (SELECT topic, \"partition\", groupid, \"offset\", committed_at FROM offset_commits "
    "QUALIFY row_number() OVER (PARTITION BY topic, \"partition\", groupid "
    "ORDER BY committed_at DESC, \"offset\" DESC) = 1)")

DECODE_SUPPLY_MESSAGES_SQL = f"WITH {SUPPLY_PARSE_SQL} SELECT * FROM moves"
SUPPLY_MESSAGE_REJECTS_SQL = (f"WITH {SUPPLY_PARSE_SQL} SELECT topic, \"partition\", \"offset\", \"timestamp\", "
                              "txt AS value, reason FROM sup_parsed WHERE reason IS NOT NULL")
SIGNED_MOVEMENTS_SQL = f"WITH {SUPPLY_PARSE_SQL} SELECT * EXCLUDE (\"timestamp\") FROM signed_kc"
SUPPLY_BALANCE_SQL = f"WITH {SUPPLY_PARSE_SQL} SELECT * FROM balance"
SUPPLY_DEFICIT_ITEMS_SQL = (
    f"WITH {SUPPLY_PARSE_SQL} SELECT CAST(row_number() OVER (ORDER BY kc, name) AS INTEGER) AS rank, "
    "name, kc, -kc AS shortfall FROM balance WHERE kc < 0")
SUPPLY_DAILY_MOVEMENTS_SQL = (
    f"WITH {SUPPLY_PARSE_SQL} SELECT name, strftime(\"timestamp\" + INTERVAL 8 HOUR, '%Y-%m-%d') AS day, kind, "
    "count(*) AS movements, CAST(sum(quantity) AS BIGINT) AS quantity FROM moves GROUP BY ALL")
SUPPLY_BALANCE_BY_INTERVAL_SQL = (
    f"WITH {SUPPLY_PARSE_SQL}, iv AS (SELECT name, "
    "epoch_us(\"timestamp\") - (epoch_us(\"timestamp\") % 10000000) AS s, "
    "sum(cg) AS cg, sum(xb) AS xb, sum(jz) AS jz, sum(xh) AS xh, sum(xq) AS xq, sum(kc) AS kc "
    "FROM signed_kc GROUP BY ALL) "
    "SELECT name, make_timestamp(s) AS interval_start, "
    + ", ".join(f"CAST(sum({c}) OVER (PARTITION BY name ORDER BY s) AS BIGINT) AS {c}"
                for c in ["cg", "xb", "jz", "xh", "xq", "kc"]) + " FROM iv")
OFFSET_LEDGER_SQL = (
    "SELECT topic, \"partition\", 'relief-balance' AS groupid, max(\"offset\") + 1 AS \"offset\" "
    "FROM supply_messages GROUP BY topic, \"partition\"")
LATEST_COMMITTED_OFFSETS_SQL = f"WITH {LATEST_COMMITS_SQL} SELECT * FROM commits"
RESUME_FROM_OFFSETS_SQL = (
    f"WITH {LATEST_COMMITS_SQL}, m AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM supply_messages) "
    "SELECT m.topic, m.\"partition\", m.\"offset\", m.\"timestamp\", m.key, m.value FROM m "
    "LEFT JOIN (SELECT * FROM commits WHERE groupid = 'relief-audit') c "
    "ON m.topic = c.topic AND m.\"partition\" = c.\"partition\" "
    "WHERE c.\"offset\" IS NULL OR m.\"offset\" >= c.\"offset\"")
CONSUMER_LAG_SQL = (
    f"WITH {LATEST_COMMITS_SQL}, ends AS (SELECT topic, \"partition\", max(\"offset\") + 1 AS end_offset "
    "FROM supply_messages GROUP BY ALL), d AS (SELECT DISTINCT topic, \"partition\", \"offset\" FROM supply_messages) "
    "SELECT c.topic, c.\"partition\", c.groupid, c.\"offset\" AS committed, e.end_offset, "
    "e.end_offset - c.\"offset\" AS lag, "
    "(SELECT count(*) FROM d WHERE d.topic = c.topic AND d.\"partition\" = c.\"partition\" "
    "AND d.\"offset\" >= c.\"offset\") AS pending "
    "FROM commits c LEFT JOIN ends e ON c.topic = e.topic AND c.\"partition\" = e.\"partition\"")
PENDING_SUPPLY_CHANGES_SQL = (
    "WITH " + SUPPLY_PARSE_SQL.replace(
        "FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM supply_messages)",
        "FROM (" + RESUME_FROM_OFFSETS_SQL + ")", 1)
    + " SELECT * FROM balance")
SUPPLY_VIEW_SQL = (
    f"WITH {SUPPLY_PARSE_SQL} SELECT name, cg AS \"采购\", xb AS \"下拨\", jz AS \"捐赠\", xh AS \"消耗\", "
    "xq AS \"需求\", kc AS \"库存\" FROM balance")
SUPPLY_FIRST_SHORTFALL_SQL = (
    "SELECT name, arg_min(interval_start, interval_start) AS interval_start, arg_min(kc, interval_start) AS kc "
    "FROM (" + SUPPLY_BALANCE_BY_INTERVAL_SQL + ") WHERE kc < 0 GROUP BY name")
SUPPLY_REPLAY_CORRECTIONS_SQL = (
    f"WITH {SUPPLY_PARSE_SQL}, moved AS (SELECT topic, \"partition\", groupid, \"offset\" AS upto, "
    "lag(\"offset\", 1, 0) OVER (PARTITION BY topic, \"partition\", groupid ORDER BY committed_at, \"offset\") AS start "
    "FROM offset_commits), times AS (SELECT c.groupid, s.topic, s.\"partition\", s.\"offset\", count(*) - 1 AS extra "
    "FROM signed_kc s JOIN moved c ON s.topic = c.topic AND s.\"partition\" = c.\"partition\" "
    "AND s.\"offset\" >= c.start AND s.\"offset\" < c.upto GROUP BY ALL HAVING count(*) > 1) "
    "SELECT groupid, name, CAST(sum(extra) AS BIGINT) AS repeats, "
    + ", ".join(f"CAST(sum({c} * extra) AS BIGINT) AS {c}" for c in S.LEDGER)
    + " FROM times JOIN signed_kc USING (topic, \"partition\", \"offset\") GROUP BY groupid, name")
SUPPLY_DEMAND_WAITS_SQL = (
    f"WITH {SUPPLY_PARSE_SQL}, flow AS (SELECT *, row_number() OVER w AS nth, "
    "sum(CASE WHEN kind IN ('采购', '下拨', '捐赠') THEN quantity ELSE 0 END) OVER w AS inflow, "
    "sum(CASE WHEN kind IN ('消耗', '需求') THEN quantity ELSE 0 END) OVER w AS outflow FROM moves "
    "WINDOW w AS (PARTITION BY name ORDER BY \"timestamp\", \"partition\", \"offset\" ROWS UNBOUNDED PRECEDING)), "
    "covered AS (SELECT r.topic, r.\"partition\", r.\"offset\", r.name, r.quantity, r.\"timestamp\" AS requested_at, "
    "arg_min(c.\"timestamp\", c.nth) AS covered_at FROM flow r LEFT JOIN flow c ON r.name = c.name AND c.nth >= r.nth "
    "AND c.inflow >= r.outflow WHERE r.kind = '需求' AND r.quantity > 0 GROUP BY ALL) "
    "SELECT *, CAST(floor((epoch_us(covered_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS wait_seconds FROM covered")
