"""Rendered pages: layout, implied tags, visibility, and no visible word lost."""

import re

import pytest

from tessera.llm.html_text import extract_text, page_texts, visible_text

CASES = {
    "inline": ("Hi <b>bold</b>, <i>ok</i>\n  then", "Hi bold, ok then"),
    "implied paragraph ends": ("<title>t</title><p>one<p>two<div>three</div>four", "one\n\ntwo\n\nthree\nfour"),
    "implied item ends": ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>", "- a\n- b\n  1. c\n  2. d"),
    "breaks in items": ("<ol><li>one<br>more</ol>x", "1. one\n   more\n\nx"),
    "table": ("<table><tr><th>Name<th>N<tr><td>long name<td>5<tr><td colspan=2>z</table>after", "Name       N\nlong name  5\nz\n\nafter"),
    "lines in cells": ("<table><tr><td>a<br>b<td>c</table>", "a  c\nb"),
    "hidden": ("a<span style='display: none'>b</span><p hidden>c</p><script>'</p>d'</script><i style='visibility:hidden'>e<b style='visibility:visible'>f</b></i>", "af"),
    "folded": ("<details><summary>s</summary>t</details><details open><summary>u</summary>v</details>", "s\nu\nv"),
    "preformatted": ("<pre>a  b\n   c\n</pre>", "a  b\n   c"),
    "references": ("&amp;&eacute;&#65;&bogus;", "&éA&bogus;"),
    "head ended by an element": ("<head><meta charset=utf-8><title>x</title>\n<style>p{}</style><p>Text<p>more", "Text\n\nmore"),
    "head ended by text": ("<html><head><title>x</title>Text <b>more</b>", "Text more"),
    "second head": ("<head><head><title>x</title></head><p>a<head>b", "ab"),
    "head with markup in its parts": ("<head><noscript><p>x</p></noscript><template><p>y</p></template></head>z", "z"),
    "stray ends": ("</div></p>a</b></td>b", "ab"),
    "null": (None, ""), "empty": ("", ""), "a tag cut short is text": ("a<p", "a<p"), "no markup": ("a < b", "a < b"),
}


@pytest.mark.parametrize("name", CASES)
def test_layout(name):
    html, text = CASES[name]
    assert visible_text(html) == text


def test_deep_and_long_pages():
    assert visible_text("<div>" * 50_000 + "x") == "x"
    assert visible_text("<table><tr><td>" * 500 + "x") == "x"
    assert len(visible_text("<p>word " * 50_000).split()) == 50_000


def test_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, "x")], "page_id bigint, html string, text string")
    assert sorted((str(r.id), r.text) for r in extract_text(pages).collect()) == [("1", "a"), ("1", "a"), ("None", "")]
    assert extract_text(pages.limit(0)).count() == 0


def test_whole_table_keeps_every_visible_word(spark, tables_dir):
    from html import unescape
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables_dir}/pages.parquet").collect()}
    rows = page_texts(spark, tables_dir).collect()
    assert len(rows) == len(pages)
    for r in rows:
        plain = re.sub(r"(?s)<!--.*?-->|<(script|style|title|noscript)\b.*?</\1>", "", pages[r.page_id] or "")
        words = lambda text: re.findall(r"\w+", text)
        assert words(re.sub(r"(?m)^\s*\d+\. ", "", r.text)) == words(unescape(re.sub(r"<[^>]*>", " ", plain))), r.page_id


def test_list_numbers():
    assert visible_text("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>") == "5. a\n6. b\n9. c\n10. d"
    assert visible_text("<ol start=x><li>a<li value=''>b</ol>") == "1. a\n2. b"
