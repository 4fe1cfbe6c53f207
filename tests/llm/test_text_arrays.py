"""Text hashes: regular texts of few letters are told apart."""

import numpy as np
import pyarrow as pa

from tessera.llm.text_arrays import byte_codes, span_hashes
from tessera.llm.token_encoder import default_tokenizer, encoder, read_tokenizer

# Two texts whose letters swap places in the Thue-Morse pattern: sums over powers of places cannot tell them apart.
PATTERN = [bin(i).count("1") % 2 for i in range(2048)]
FIRST, SECOND = ("".join(letters[i] for i in PATTERN) for letters in ("ab", "ba"))


def test_patterned_texts_have_their_own_hashes():
    data = np.frombuffer(f"{FIRST}\n{SECOND}\n{FIRST}".encode(), np.uint8)
    starts = np.array([0, 2049, 4098])
    one, two, again = span_hashes(data, starts, starts + 2048, byte_codes(fold_case=False))
    assert one == again != two


def test_hash_ignores_place_and_case():
    data = np.frombuffer(b"Word  wORD wordy", np.uint8)
    hashes = span_hashes(data, np.array([0, 6, 11]), np.array([4, 10, 16]), byte_codes(fold_case=True))
    assert hashes[0] == hashes[1] != hashes[2]
    assert len(span_hashes(data, np.zeros(0, int), np.zeros(0, int), byte_codes(fold_case=True))) == 0


def test_patterned_texts_have_their_own_ids():
    tool = encoder(read_tokenizer(default_tokenizer()))
    ids, counts = tool.encode(pa.array([FIRST, SECOND]))
    assert tool.tokenizer.decode(ids[:counts[0]].tolist()) == FIRST
    assert tool.tokenizer.decode(ids[counts[0]:].tolist()) == SECOND
