"""Token alignment against a plain walk over both tokenizers' whole-text tokens."""

import hashlib
from collections import Counter, defaultdict

import sentencepiece

from tessera.llm.token_alignment import align_tokens, default_piece_model, document_alignment
from tessera.llm.token_encoder import default_tokenizer, encoder, read_tokenizer

TEXTS = ["", None, " ", "a", "Hello world, hello  there!\n\n x", "Hello world, hello  there!\n\n x", "don't <|endoftext|> <s> </s> <0x41> <unk>", "a▁b", "日本語 é ß 🙂", "\t tab\r\n",
         "end ", "   lead", "word " * 30_000, "x y", "ﬁ ① Å", "\x00 a", "supercalifragilistic 12345 67,8"]


def plain(rows):
    tool = encoder(read_tokenizer(default_tokenizer())).tokenizer
    model = sentencepiece.SentencePieceProcessor(model_file=default_piece_model())
    found, counts = {}, Counter()
    for i, text in rows:
        a, b, groups, links = [], [], [], []
        if text:
            a = tool.encode(" " + text, add_special_tokens=False).ids
            b = model.encode(text)
            spell_a = [tool.decode([x]).encode() if "�" not in tool.decode([x]) else None for x in a]
            spell_b = [bytes([int(model.id_to_piece(x)[3:5], 16)]) if model.is_byte(x) else model.id_to_piece(x).replace("▁", " ").encode() for x in b]
            if None in spell_a:  # parts of characters: their lengths follow from the names, one character a byte
                spell_a = [b"?" * len(tool.id_to_token(x)) for x in a]
            if b"".join(spell_b) != (" " + text).encode():
                a, b = [], []
            ends_a, ends_b = ({sum(map(len, s[:k + 1])): k for k in range(len(s))} if len(s) < 999 else None for s in (spell_a, spell_b))
            if ends_a is None or ends_b is None:
                ends_a, ends_b = ({e: k for k, e in enumerate(_running(s))} for s in (spell_a, spell_b))
            if a:
                at_a = at_b = 0
                for end in sorted(ends_a.keys() & ends_b.keys()):
                    groups.append((a[at_a:ends_a[end] + 1], b[at_b:ends_b[end] + 1]))
                    links.append((a[ends_a[end]], b[ends_b[end]]))
                    at_a, at_b = ends_a[end] + 1, ends_b[end] + 1
        counts.update(links)
        found[i] = (len(a), len(b), groups, links)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    line = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return {i: (na, nb, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                hashlib.sha256(line(groups).encode()).hexdigest() if groups else "") for i, (na, nb, groups, links) in found.items()}


def _running(parts):
    total = 0
    for x in parts:
        total += len(x)
        yield total


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a int")
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, default_tokenizer(), default_piece_model()).collect()}
    assert found == plain(list(enumerate(TEXTS)))
    assert align_tokens(docs.limit(0), default_tokenizer(), default_piece_model()).count() == 0
    assert align_tokens(docs.where("text is null"), default_tokenizer(), default_piece_model()).first().groups_sha256 == ""


def test_whole_table(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    assert {r.doc_id: tuple(r)[1:] for r in document_alignment(spark, tables_dir).collect()} == plain(docs)
