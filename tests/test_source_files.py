"""Original text lines of chats and campaigns, and reports over small made-up rows."""

import datetime

import pytest

from tessera.operators import campaign, chats, itemsets
from tessera.sources.schemas import CAMPAIGN_FIELDS


def test_call_lines(spark):
    fields = ";".join(str(i) for i in range(20))
    lines = [(1, "calls/07/train.csv", f'{fields};"yes"\r'), (2, "test.csv", f"{fields};no"), (3, "a/train.csv", ";".join(f'"{c}"' for c in CAMPAIGN_FIELDS)),
             (4, "a/train.csv", f"{fields};YES"), (5, "a/train.csv", f"{fields};no;"), (6, "a/train.csv", ""), (7, "a/train.csv", ";" * 20 + "no")]
    found = {r.call_id: r for r in campaign.check_call_lines(spark.createDataFrame(lines, "line_id bigint, file_name string, value string")).collect()}
    assert {i: r.status for i, r in found.items()} == {1: "valid", 2: "valid", 4: "quarantined", 5: "quarantined", 6: "quarantined", 7: "valid"}
    assert (found[1].source_file, found[1].age, found[1].y, found[2].source_file, found[7].age) == ("train", "0", "yes", "test", "")


def test_chat_lines(spark):
    lines = ['{"conversationId": "12", "accountNum": "7", "startedAt": "2021-01-16T09:35:25Z", "messages": [{"text": "\\u00e9", "seq": 1}], "other": {}}',
             '{"conversationId": "12", "accountNum": 7, "messages": []}', '{"conversationId": 12}', '{"conversationId": "12x"}', '{"conversationId": "1', "", None, "[1]", '{"conversationId": "12\\n"}']
    rows = chats.check_chatlog_lines(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")).orderBy("line_id").collect()
    assert [r.status for r in rows] == ["valid", "valid"] + ["quarantined"] * 7
    assert [r.account_num for r in rows[:2]] == [7, 7] and rows[0].started_at is not None and rows[1].started_at is None
    assert [(m.seq, m.sender, m.text) for m in rows[0].messages] == [(1, None, "é")] and rows[1].messages == []


def test_waits_for_a_first_reply(spark):
    at = lambda s: datetime.datetime(2020, 1, 1) + datetime.timedelta(seconds=s)
    first = ("1", " Ann ", [("agent", at(0)), ("customer", at(1.5)), (None, at(2)), ("agent", at(4))])
    rows = [first, first, ("1", "ann", [("agent", at(3))]), ("2", "ANN", []), ("3", "Ann", None), ("4", "Bob", [("customer", at(1))])]
    found = chats.response_report(spark.createDataFrame(rows, "conversation_id string, agent_name string, messages array<struct<sender:string,sent_at:timestamp>>"))
    assert {tuple(r) for r in found.collect()} == {("ann", 3, 1, 1.5, 1.5), ("bob", 1, 0, None, None)}


def test_rules(spark):
    baskets = [["a", "b"], ["a", "b", "c"], ["a"], ["c"]]
    found = itemsets.association_rules(itemsets.frequent_itemsets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 0.5), 4)
    assert {(tuple(r.antecedent), r.consequent, r.freq): (r.confidence, r.lift) for r in found.collect()} == {
        (("a",), "b", 2): (pytest.approx(2 / 3), pytest.approx(4 / 3)), (("b",), "a", 2): (1.0, pytest.approx(4 / 3))}
