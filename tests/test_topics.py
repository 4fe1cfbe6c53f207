"""Mail topics: proper distributions that explain the mails better than the classes' own terms halfway do."""

import numpy as np

from tessera.plans.mail import bag_of_words, build_vocabulary, drop_sparse_mails, load_mail_labels, mail_topics
from tessera.sources.tables import read_published


def quality(counts: np.ndarray, topics: np.ndarray) -> float:
    """Mean log probability of an occurrence under each mail's best mix, found by expectation maximisation."""
    mix = np.full((len(counts), len(topics)), 1 / len(topics))
    for _ in range(200):
        expected = counts / np.maximum(mix @ topics, 1e-300)
        mix *= expected @ topics.T
        mix /= mix.sum(axis=1, keepdims=True)
    return float((counts * np.log(np.maximum(mix @ topics, 1e-300))).sum() / counts.sum())


def test_topics_explain_mails(spark, tables_dir, tmp_path):
    rows = mail_topics(spark, tables_dir, out_root=str(tmp_path)).collect()
    terms = {r.term: r.idx for r in build_vocabulary(spark, tables_dir).collect()}
    found = np.zeros((10, len(terms)))
    for r in rows:
        found[r.topic, terms[r.term]] = r.weight
    assert len(rows) == found.size and (found > 0).all() and np.allclose(found.sum(axis=1), 1, atol=1e-6)

    names = {r.name: i for i, r in enumerate(drop_sparse_mails(spark, tables_dir).collect())}
    counts = np.zeros((len(names), len(terms)))
    for r in bag_of_words(spark, tables_dir).collect():
        if r.name in names:
            counts[names[r.name], r.idx] = r["count"]
    labels = {names[r.name]: r.label for r in load_mail_labels(spark, tables_dir).collect() if r.name in names}
    share = lambda rows: counts[rows].sum(axis=0) / counts[rows].sum()
    single = quality(counts, share(list(range(len(counts))))[None])
    classes = quality(counts, np.stack([share([i for i, x in labels.items() if x == c]) for c in (0, 1)]))
    assert quality(counts, found) >= (single + classes) / 2
    assert read_published(spark, str(tmp_path), "mail_mixes").count() == len(names)
