"""Chat-log jobs over the ``chatlogs`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators import chats as ops
from tessera.operators import loading
from tessera.session import output_root
from tessera.sources.tables import publish, read_table, table_path


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chatlogs")


def load_chatlogs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Read records with the declared nested schema, quarantine bad ids, publish."""
    out_root = out_root or output_root(spark, "load_chatlogs")
    tagged = ops.check_chatlogs(_records(spark, tables_dir))
    snapshot = loading.publish_checked(tagged, out_root, "chatlogs")
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    return loading.read_checked(spark, snapshot, schema)


def chatlog_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level field names of the records, numbered in code-point order."""
    # The files' own schema, not the declared one.
    return ops.list_columns(spark, spark.read.parquet(table_path(tables_dir, "chatlogs")))


def chatlog_attribute(spark: SparkSession, tables_dir: str, attr: str = "agent_name") -> DataFrame:
    """One chosen field of every record, as text."""
    return ops.project_attribute(_records(spark, tables_dir), attr)


def chatlog_sql_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record, selected whole through a named SQL view."""
    return ops.sql_select(spark, _records(spark, tables_dir))


def agent_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account and conversation of the two agents' conversations below account 1000."""
    return ops.agent_conversations(_records(spark, tables_dir))


def agent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested messages of every conversation of one agent."""
    return ops.agent_messages(_records(spark, tables_dir))


def device_conversation_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agents' low-account conversations that are also Device conversations."""
    return ops.device_conversation_join(_records(spark, tables_dir))


def flatten_messages(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Flatten messages and publish them as the message table."""
    out_root = out_root or output_root(spark, "flatten_messages")
    flat = ops.flatten_messages(_records(spark, tables_dir))
    path = publish(flat, out_root, "messages")
    return spark.read.schema(flat.schema).parquet(path)


def load_chatlog_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Records read from the original JSON lines; invalid lines are quarantined."""
    out_root = out_root or output_root(spark, "load_chatlog_files")
    tagged = ops.check_chatlog_lines(read_table(spark, tables_dir, "chatlog_lines"))
    snapshot = loading.publish_checked(tagged, out_root, "chatlogs")
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    return loading.read_checked(spark, snapshot, schema).drop("value")


def agent_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per support agent: conversations, answered ones, and waits for a first reply."""
    return ops.response_report(_records(spark, tables_dir))


# --- The same results in SQL, over views named after the input tables. -------

LOAD_CHATLOGS_SQL = """
SELECT * FROM chatlogs WHERE regexp_full_match(conversation_id, '[0-9]+')"""

AGENT_RESPONSE_REPORT_SQL = """
WITH records AS (SELECT lower(regexp_replace(agent_name, '^\\s+|\\s+$', '', 'g')) AS agent, conversation_id, messages FROM chatlogs),
talks AS (SELECT DISTINCT agent, conversation_id FROM records),
sent AS (SELECT agent, conversation_id, m.sender AS sender, m.sent_at AS sent_at
         FROM (SELECT agent, conversation_id, unnest(messages) AS m FROM records)),
questions AS (SELECT agent, conversation_id, min(sent_at) AS question FROM sent WHERE sender = 'customer' GROUP BY ALL),
replies AS (SELECT agent, conversation_id, question, min(sent_at) AS reply FROM sent JOIN questions USING (agent, conversation_id)
            WHERE sender = 'agent' AND sent_at >= question GROUP BY ALL),
waits AS (SELECT agent, (epoch_us(reply) - epoch_us(question)) / 1e6 AS wait FROM talks LEFT JOIN replies USING (agent, conversation_id))
SELECT agent, count(*) AS n_conversations, count(wait) AS n_answered, avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits GROUP BY agent"""

CHATLOG_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column_name) AS INT) AS position, column_name AS name
FROM (DESCRIBE chatlogs)"""

CHATLOG_ATTRIBUTE_SQL = "SELECT agent_name AS value FROM chatlogs"

CHATLOG_SQL_SELECT_SQL = "SELECT * FROM chatlogs"

AGENT_CONVERSATIONS_SQL = """
SELECT account_num, conversation_id FROM chatlogs
WHERE agent_name IN ('Liesl Varrow', 'Teodor Pryce-Allard') AND account_num < 1000"""

AGENT_MESSAGES_SQL = "SELECT agent_name, messages FROM chatlogs WHERE agent_name = 'Liesl Varrow'"

DEVICE_CONVERSATION_JOIN_SQL = f"""
SELECT l.conversation_id, l.account_num, r.category, r.agent_name
FROM ({AGENT_CONVERSATIONS_SQL}) l
JOIN (SELECT category, agent_name, conversation_id FROM chatlogs
      WHERE category = 'Device' AND account_num < 1000) r USING (conversation_id)"""

FLATTEN_MESSAGES_SQL = """
SELECT conversation_id, account_num, agent_name, category, channel, started_at,
       m.seq, m.sender, m.sent_at, m.text
FROM (SELECT *, unnest(messages) AS m FROM chatlogs)"""
