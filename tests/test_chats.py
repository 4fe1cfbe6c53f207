"""Chat-log queries against SQL over the same tables, plus hand-made edge cases."""

import datetime as dt

import pytest

from conftest import assert_same_rows, rows_of
from tessera.operators import chats as ops
from tessera.plans import chats as plans
from tessera.sources import schemas
from tessera.sources.text import read_json

CASES = {
    "load_chatlogs": (plans.load_chatlogs, plans.LOAD_CHATLOGS_SQL),
    "chatlog_columns": (plans.chatlog_columns, plans.CHATLOG_COLUMNS_SQL),
    "chatlog_attribute": (plans.chatlog_attribute, plans.CHATLOG_ATTRIBUTE_SQL),
    "chatlog_sql_select": (plans.chatlog_sql_select, plans.CHATLOG_SQL_SELECT_SQL),
    "agent_conversations": (plans.agent_conversations, plans.AGENT_CONVERSATIONS_SQL),
    "agent_messages": (plans.agent_messages, plans.AGENT_MESSAGES_SQL),
    "device_conversation_join": (plans.device_conversation_join, plans.DEVICE_CONVERSATION_JOIN_SQL),
    "flatten_messages": (plans.flatten_messages, plans.FLATTEN_MESSAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, tables_dir, duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck, sql)


@pytest.fixture()
def records(spark):
    # Made-up conversations: empty and missing message lists, accounts 999 and
    # 1000, a null account, a re-delivered id and a non-numeric id.
    t = dt.datetime(2020, 1, 1)
    msg = (1, "agent", t, "hi")
    rows = [
        ("1", 999, "Liesl Varrow", "Device", "web", t, [msg]),
        ("1", 999, "Liesl Varrow", "Device", "web", t, [msg, (2, "user", t, "ok")]),
        ("2", 1000, "Liesl Varrow", "Device", None, t, []),
        ("3", None, "Teodor Pryce-Allard", "Device", None, t, None),
        ("4", 5, "LIESL VARROW", "Device", "sms", t, [msg]),
        ("x5", 7, "Teodor Pryce-Allard", "device", "app", t, [msg]),
    ]
    return spark.createDataFrame(rows, schemas.CHATLOGS)


def test_filters_and_join(records):
    assert rows_of(ops.agent_conversations(records)) == [(7, "x5"), (999, "1"), (999, "1")]
    joined = rows_of(ops.device_conversation_join(records))
    # Two left rows meet two right rows with id 1; 'device' never matches 'Device'.
    assert joined == [("1", 999, "Device", "Liesl Varrow")] * 4


def test_flatten_skips_empty_and_null(records):
    flat = ops.flatten_messages(records)
    assert flat.count() == 5
    assert flat.columns == ["conversation_id", "account_num", "agent_name", "category", "channel",
                            "started_at", "seq", "sender", "sent_at", "text"]


def test_quarantine_bad_ids(records):
    tagged = ops.check_chatlogs(records)
    assert sorted(r.conversation_id for r in tagged.where("status = 'quarantined'").collect()) == ["x5"]


def test_columns_by_code_point(spark, records):
    got = [r.name for r in ops.list_columns(spark, records.select("messages", "agent_name", "account_num")).collect()]
    assert got == ["account_num", "agent_name", "messages"]


def test_json_round_trip(spark, records, tmp_path):
    path = str(tmp_path / "chats")
    records.write.json(path)
    back = read_json(spark, path, schemas.CHATLOGS)
    assert rows_of(back) == rows_of(records)


def test_limits_and_sql_view(spark, records):
    from tessera.operators.sql import sql_view
    assert ops.project_attribute(records, "account_num", n=2).count() == 2
    assert ops.agent_messages(records, "Liesl Varrow", n=1).count() == 1
    got = sql_view(spark, records, "chat_test_view",
                   "SELECT count(*) AS n FROM chat_test_view WHERE agent_name = :agent", agent="Liesl Varrow")
    assert got.collect()[0].n == 3
