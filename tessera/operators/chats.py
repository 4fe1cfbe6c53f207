"""Chat-log analytics over nested conversation records.

Records keep their nested shape (a list of message structs).  Filters compare
agent names and categories exactly, so case and trailing spaces matter, and a
null account number never passes a numeric bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.loading import first_reason, with_status
from tessera.operators.sql import sql_view

DEFAULT_AGENTS = ("Liesl Varrow", "Teodor Pryce-Allard")


def check_chatlogs(records: DataFrame) -> DataFrame:
    """Records tagged for loading: a conversation id must be present and all digits."""
    reason = first_reason([
        (F.col("conversation_id").isNotNull(), "missing conversation_id"),
        (F.col("conversation_id").rlike(r"^[0-9]+\z"), "conversation_id not numeric"),
    ])
    return with_status(records, reason)


def check_chatlog_lines(lines: DataFrame) -> DataFrame:
    """Lines of JSON chat logs with the source's field names, as records tagged for loading.

    ``lines`` has line_id and value.  A line must be one JSON object whose
    conversationId is a text of digits; other fields may be missing or null.
    """
    # The parser ignores what follows a complete value, so the line must also hold up inside a list and inside an object.
    alone = ((F.size(F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).cast("array<variant>")) == 1)
             & F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"line":'), "value", F.lit(',"end":0}'))), "$.end", "int").isNotNull())
    record = F.try_parse_json("value")
    kind = lambda path: F.schema_of_variant(F.try_variant_get("record", path, "variant"))
    text = lambda path: F.try_variant_get("record", path, "string")
    time = lambda column: F.try_to_timestamp(column)
    messages = F.try_variant_get("record", "$.messages", "array<struct<seq:int,sender:string,sentAt:string,text:string>>")
    is_id = (kind("$.conversationId") == "STRING") & text("$.conversationId").rlike(r"^[0-9]+\z")
    tagged = with_status(lines.withColumn("record", record), first_reason([
        (F.col("record").isNotNull() & F.schema_of_variant("record").startswith("OBJECT") & alone, "not a JSON object"),
        (is_id, "conversationId not a text of digits")]))
    return tagged.select(
        "line_id", text("$.conversationId").alias("conversation_id"), text("$.accountNum").try_cast("bigint").alias("account_num"),
        text("$.agentName").alias("agent_name"), text("$.category").alias("category"), text("$.channel").alias("channel"),
        time(text("$.startedAt")).alias("started_at"),
        F.transform(messages, lambda m: F.struct(m["seq"].alias("seq"), m["sender"].alias("sender"), time(m["sentAt"]).alias("sent_at"),
                                                 m["text"].alias("text"))).alias("messages"),
        "value", "reason", "status")


def response_report(records: DataFrame) -> DataFrame:
    """agent, n_conversations, n_answered, and mean and longest wait in seconds for a first reply.

    Agents are told apart without outer white space and case; records with the
    same agent and conversation are one conversation, so redelivery changes nothing.
    """
    agent = F.lower(F.regexp_replace("agent_name", r"(?U)^\s+|\s+$", ""))
    sent = records.select(agent.alias("agent"), "conversation_id", F.explode_outer("messages").alias("m"))
    when = lambda sender: F.when(F.col("m.sender") == sender, F.unix_micros("m.sent_at"))
    talks = (sent.groupBy("agent", "conversation_id")
             .agg(F.min(when("customer")).alias("question"), F.collect_set(when("agent")).alias("replies")))
    reply = F.array_min(F.filter("replies", lambda t: t >= F.col("question")))
    waits = talks.select("agent", ((reply - F.col("question")) / 1e6).alias("wait"))
    return waits.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_conversations"), F.count("wait").alias("n_answered"),
        F.avg("wait").alias("mean_wait_seconds"), F.max("wait").alias("max_wait_seconds"))


def list_columns(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Top-level field names with their 1-based rank in code-point order.

    Only the schema is read; the answer does not depend on field order.
    """
    names = sorted(records.columns, key=lambda n: [ord(ch) for ch in n])
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, name string")


def project_attribute(records: DataFrame, attr: str = "agent_name", n: int | None = None) -> DataFrame:
    """One chosen field of every record (or of the first ``n``), as text, in a column named value."""
    values = records.select(F.col(attr).cast("string").alias("value"))
    return values if n is None else values.limit(n)


def sql_select(spark: SparkSession, records: DataFrame, view: str = "chatlogs") -> DataFrame:
    """Register the records as a SQL view and select them whole."""
    return sql_view(spark, records, view, f"SELECT * FROM {view}")


def agent_conversations(records: DataFrame, agents: Sequence[str] = DEFAULT_AGENTS,
                        max_account: int = 1000) -> DataFrame:
    """account_num and conversation_id of the agents' conversations below an account bound."""
    return (records.where(F.col("agent_name").isin(list(agents)) & (F.col("account_num") < max_account))
            .select("account_num", "conversation_id"))


def agent_messages(records: DataFrame, agent: str = DEFAULT_AGENTS[0], n: int | None = None) -> DataFrame:
    """agent_name and the nested messages of every record of one agent (or the first ``n``)."""
    found = records.where(F.col("agent_name") == agent).select("agent_name", "messages")
    return found if n is None else found.limit(n)


def category_conversations(records: DataFrame, category: str = "Device",
                           max_account: int = 1000) -> DataFrame:
    """category, agent_name and conversation_id of one category below an account bound."""
    return (records.where((F.col("category") == category) & (F.col("account_num") < max_account))
            .select("category", "agent_name", "conversation_id"))


def device_conversation_join(records: DataFrame, agents: Sequence[str] = DEFAULT_AGENTS,
                             category: str = "Device", max_account: int = 1000) -> DataFrame:
    """Self-join: the agents' low-account conversations that are also ``category`` ones.

    Both sides are filtered before the join (the filters reach the scan), and
    every left row meets every right row with the same id.
    """
    left = agent_conversations(records, agents, max_account)
    right = category_conversations(records, category, max_account)
    return left.join(right, "conversation_id", "inner").select(
        "conversation_id", "account_num", "category", "agent_name")


def flatten_messages(records: DataFrame) -> DataFrame:
    """One row per message with every field of its conversation; empty lists give none."""
    return (records.select("conversation_id", "account_num", "agent_name", "category", "channel",
                           "started_at", F.explode("messages").alias("m"))
            .select("conversation_id", "account_num", "agent_name", "category", "channel",
                    "started_at", "m.seq", "m.sender", "m.sent_at", "m.text"))
