"""Document queries over a whole table with odd rows, against plain Python."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from moodcast.llm import (
    credentials,
    decontamination,
    jaccard_groups,
    language_id,
    line_dedup,
    packing,
    quality_model,
    quality_rules,
)

SPACE = " \t\n\v\f\r"
ASCII_LOWER = {code: code + 32 for code in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(odd) -> dict[int, str | None]:
    table = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"])
    return {row["doc_id"]: row["text"] for row in table.to_pylist()}


def results(df, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_lines_stay_once(spark, odd, texts):
    lines = {doc: [(line, line.strip(SPACE).translate(ASCII_LOWER)) for line in (text or "").split("\n")] for doc, text in texts.items()}
    holders = defaultdict(set)
    for doc, pairs in lines.items():
        for _, key in pairs:
            holders[key].add(doc)
    last = {key: max(docs) for key, docs in holders.items() if len(key) >= 40 and len(docs) >= 5}
    want = {}
    for doc, pairs in lines.items():
        kept = [line for line, key in pairs if last.get(key, doc) == doc]
        want[doc] = (len(pairs), len(pairs) - len(kept), digest("\n".join(kept)))
    assert last and results(line_dedup.deduplicated_lines(spark, odd), "n_lines", "n_dropped", "kept_sha256") == want


def test_quality_measures(spark, odd, texts):
    want = {}
    for doc, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        want[doc] = (len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = results(quality_rules.document_quality(spark, odd), *columns, "kept")
    assert {doc: row[:-1] for doc, row in got.items()} == want
    assert not any(row[-1] and row[-2] for row in got.values())


def test_secrets(spark, odd, texts):
    names = r"(password|passwd|secret|token|api_?key)"
    assign = re.compile(names + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    kinds = [("assign", assign, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    want, spans = {}, {}
    for doc, text in texts.items():
        found = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern, part, shortest) in enumerate(kinds)
            for m in pattern.finditer(text or "")
            if len(m[part]) >= shortest
        ]
        spans[doc] = [span for _, _, span in sorted(found)]
        counts = Counter(order for _, order, _ in found)
        want[doc] = (counts[0], counts[1], counts[2], digest(",".join(spans[doc])))
    got = results(credentials.document_secrets(spark, odd), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert any(spans.values()) and {doc: row[:-1] for doc, row in got.items()} == want
    assert all(set(spans[doc]) <= set(row[-1].split(",")) for doc, row in got.items())


def test_benchmark_passages(spark, odd, texts):
    windows = defaultdict(set)
    for row in pq.read_table(os.path.join(odd, "benchmark.parquet")).to_pylist():
        words = LETTERS.findall((row["text"] or "").translate(ASCII_LOWER))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(str(row["item_id"]))
    sizes, want = {len(window) for window in windows}, {}
    for doc, text in texts.items():
        words = LETTERS.findall((text or "").translate(ASCII_LOWER))
        hit, items = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        contaminated = len(hit) > 0 and 20 * len(hit) >= len(words)
        want[doc] = (len(words), len(hit), len(items), digest(",".join(sorted(items))), contaminated)
    columns = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert any(row[-1] for row in want.values())
    assert results(decontamination.benchmark_contamination(spark, odd), *columns) == want


def test_components_of_similar_documents(spark, odd, texts):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        sets[doc] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    holders, component = defaultdict(list), {doc: doc for doc in texts}
    for doc in sorted(sets):
        shared = Counter(other for shingle in sets[doc] for other in holders[shingle])
        for other, n in shared.items():
            if 100 * n >= 85 * (len(sets[doc]) + len(sets[other]) - n) and component[doc] != component[other]:
                low, high = sorted((component[doc], component[other]))
                component = {d: low if c == high else c for d, c in component.items()}
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    want = {doc: (len(sets[doc]), component[doc]) for doc in texts}
    assert any(doc != first for doc, first in component.items())
    assert results(jaccard_groups.word_shingle_links(spark, odd), "n_shingles", "component_id") == want


def test_packed_pieces_hold_every_token_once(spark, odd, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for doc, text in texts.items()}
    reached, sequences = Counter(), defaultdict(list)
    for row in packing.packed_documents(spark, odd).orderBy("doc_id", "start").collect():
        piece = tokens[row.doc_id][row.start : row.start + row.length]
        assert row.start == reached[row.doc_id] and row.length == len(piece) > 0
        assert row.ids_crc32 == zlib.crc32(array("I", piece).tobytes()) and row.doc_tokens == len(tokens[row.doc_id])
        reached[row.doc_id] += row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    assert reached == {doc: len(ids) for doc, ids in tokens.items()}
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048


def test_learned_scores_cover_every_document(spark, odd, texts):
    quality = results(quality_model.document_scores(spark, odd), "held_out", "score", "predicted")
    languages = results(language_id.document_languages(spark, odd), "held_out", "lang_pred", "score")
    assert set(quality) == set(languages) == set(texts)
    for doc, text in texts.items():
        key = zlib.crc32(str(doc).encode())
        held_out, score, predicted = quality[doc]
        assert held_out == (key % 3 == 1) and 0 <= score <= 1 and predicted == (score >= 0.5)
        held_out, language, score = languages[doc]
        assert held_out == (key % 5 == 0) and 0 <= score <= 1
        assert (language == "und") == (not any(c.isalpha() for c in text or ""))
