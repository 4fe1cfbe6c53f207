"""Connected components of long paths, joined at once or in turns."""

from tessera.llm import components


def test_few_links_are_joined_at_once(spark, monkeypatch):
    """Made-up paths through 300 nodes each: few links need one more stage, more links several, for the same result."""
    links = spark.range(600).where("id % 300 != 299").selectExpr("id + 1 AS a", "id AS b").repartition(8)
    stages, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, label: stages.append(label) or write(df, label))
    for held in (components.HELD, 20):
        monkeypatch.setattr(components, "HELD", held)
        stages.clear()
        found = {tuple(r) for r in components.connected_components(links).select("node", "component").collect()}
        assert found == {(i, i // 300 * 300) for i in range(600)}
        assert (len(stages) == 2) == (held > 600)
