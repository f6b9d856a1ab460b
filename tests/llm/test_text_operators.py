"""Text operators against brute force, exact round trips and planted cases.

All documents and conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodwire.llm import packing, tokens
from moodwire.llm.chat import conversation_digests, format_conversations
from moodwire.llm.lines import drop_shared_lines
from moodwire.llm.mixing import copies_to_take, document_sizes, mix_documents
from moodwire.llm.near_duplicates import KEYS, drop_near_duplicates, near_duplicate_groups, sketch
from moodwire.llm.packing import best_fit, pack_documents
from moodwire.llm.tokens import encoding, tokenizer_dir
from moodwire.llm.toxicity import drop_toxic, toxicity_scores

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], DOCS)


def test_shared_lines_match_brute_force(spark):
    rng = random.Random(2)
    lines = ["Short", "  This line is in many documents ", "this LINE is in many documents", "", "Élan vital and nothing else here",
             *[f"line number {n} of a rather long list" for n in range(12)]]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 6))) for _ in range(40)] + [None, ""]
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    want = {i: ("\n".join(x for x in (t or "").split("\n") if not gone(i, x)), sum(gone(i, x) for x in (t or "").split("\n")))
            for i, t in enumerate(texts)}
    rows = drop_shared_lines(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.text or "", r.n_dropped) for r in rows} == want
    assert drop_shared_lines(documents(spark, [])).collect() == []


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    base = [[rng.choice(words) for _ in range(60)] for _ in range(12)]
    texts = []
    for b in base:
        for _ in range(6):
            copy = list(b)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), "one", "ONE ", None, "", " \n"]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    rows = near_duplicate_groups(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = drop_near_duplicates(docs, shingle_words=2)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)


def test_sketches_hold_few_texts_at_a_time():
    texts = [f"{n} " + " ".join(["word" * 12] * 100) for n in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in sketch(5, KEYS)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts) and peak < batch.nbytes / 2


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    docs = documents(spark, rows)
    taken = copies_to_take(document_sizes(docs)).collect()
    total, largest = defaultdict(int), max(r.size for r in taken)
    for r in taken:
        total[r.source, r.target] += r.copies * r.size
        assert 0 <= r.copies <= 3
    assert all(abs(words - target) <= largest for (_, target), words in total.items())
    assert sum(target for _, target in total) == pytest.approx(sum(r.size for r in taken))
    again = {r.doc_id: r.copies for r in copies_to_take(document_sizes(docs)).collect()}
    assert again == {r.doc_id: r.copies for r in taken}
    assert Counter(r.doc_id for r in mix_documents(docs).collect()) == Counter({i: c for i, c in again.items() if c})


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(8)
    lengths = sorted((rng.randint(1, 32) for _ in range(300)), reverse=True)
    rooms = []
    for length, (number, offset) in zip(lengths, best_fit(lengths, 32)):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            assert rooms[number] == min(fitting) and offset == 32 - rooms[number]
        else:
            assert (number, offset) == (len(rooms), 0)
            rooms.append(32)
        rooms[number] -= length


def test_packing_keeps_every_token_once(spark):
    texts = ["", None, "Hello  world\n\n", "Ça va? 日本語 " * 40, "word " * 900, "<|endoftext|> x", "a" * 3000]
    rows = pack_documents(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), window=256).collect()
    codec, ends = encoding(tokenizer_dir(None)), defaultdict(int)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == [*codec.encode(text or "", allowed_special="all"), 1]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256


def test_packing_encodes_each_text_in_one_go(monkeypatch):
    """Texts of ever new words cost one call each, not one call a word."""
    codec, calls = encoding(tokenizer_dir(None)), []
    monkeypatch.setattr(tokens, "encoding", lambda folder: calls.append(folder) or codec)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = [" ".join(f"new{n}word{i}" for n in range(50)) for i in range(20)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(20)), "text": texts})
    pieces = pa.Table.from_batches(packing.pack(2048, 1, tokenizer_dir(None))(iter([batch]))).to_pylist()
    assert {p["doc_id"]: np.frombuffer(p["ids"], "<u4").tolist() for p in pieces} == \
        {i: [*codec.encode_ordinary(text), 1] for i, text in enumerate(texts)}
    assert len(calls) == len(texts)


def test_full_token_cache_keeps_ids_and_stays_small(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 5)
    rng, words = random.Random(3), tokens.WordTokens(tokenizer_dir(None))
    for _ in range(50):
        text = " ".join(rng.choices(["a", "be", "sea", "déjà", "garage", "it's", "x1", "(so)", "no.", "ten\n", "offer"], k=8))
        assert np.frombuffer(words.text_ids(text), "<u4").tolist() == encoding(tokenizer_dir(None)).encode_ordinary(text)
        assert len(words) <= 5 and len(words.last) <= 5


def test_conversations_round_trip(spark):
    control = "</s>[INST] ok [/INST] <\\|im_end|> <|eot_id|>"
    talks = {1: [("user", "Hi"), ("assistant", "Hello <b>")], 2: [("user", "Hi"), ("assistant", "Hello <b>"), ("user", "Bye")],
             3: [("user", control), ("assistant", control)], 4: [("user", "Hi"), ("assistant", "")], 5: [("assistant", "Ünï 日本")]}
    rows = [(c, n, role, text or None) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    sequences = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    said = "".join(f"{n}{r.ids}" for n, r in enumerate(sequences.collect()))
    assert said.count(str(encoding(tokenizer_dir(None)).encode_ordinary("Hello"))[1:-1]) == 1  # shared turns stand once
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in conversation_digests(sequences).collect():
        turns = talks.pop(r.conv_id)
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert not talks


def toxic_corpus(spark):
    rng = random.Random(9)
    clean, foul = [f"calm{n}x".translate(str.maketrans("0123456789", "abcdefghij")) for n in range(300)], ["vile", "scum", "filth"]
    rows, marks = [], []
    for i in range(600):
        toxic = i % 6 == 0
        words = [rng.choice(clean) for _ in range(40)] + [rng.choice(foul) for _ in range(4 * toxic)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), "ab"[i % 2]))
        marks.append((i, int(not toxic), int(toxic)))
    return documents(spark, [*rows, (None, None, None), (9999, "", "a")]), \
        spark.createDataFrame(marks[:400], "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(spark):
    docs, labels = toxic_corpus(spark)
    found = {r.doc_id for r in toxicity_scores(docs, labels).where("is_toxic").collect()}
    toxic = set(range(0, 600, 6))
    assert found <= toxic and len(found) >= 0.95 * len(toxic)
    assert toxicity_scores(docs, labels.limit(0)).where("is_toxic").count() == 0


def test_pipeline_stages(spark, scratch_dir):
    docs, labels = toxic_corpus(spark)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns, name
    pieces = corpus_pipeline.run(spark, scratch_dir)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert len(ids) > 300 and len(ids & set(range(0, 600, 6))) <= 5


def test_very_long_white_space_is_tokenized_like_the_rest(spark):
    """Ids equal those of the tokenizer library, which reads the same vocabulary."""
    gap = "a" + " " * 1_500_000 + "b\n" + "\n" * 1_200_000 + " c"
    texts = [gap, "one  two\tthree <|endoftext|> four", "Élan 日本 " * 50, "", "\r\n  x"]
    whole = Tokenizer.from_file(f"{tokenizer_dir(None)}/byte_bpe_50k.json")
    found = defaultdict(list)
    for row in pack_documents(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect():
        found[row.doc_id].append((row.start, np.frombuffer(row.ids, dtype="<u4")))
    for i, text in enumerate(texts):
        ids = np.concatenate([ids for _, ids in sorted(found[i], key=lambda piece: piece[0])])
        assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]
    talks = spark.createDataFrame([(1, 0, "user", gap), (1, 1, "assistant", gap[::-1])],
                                  "conv_id long, turn long, role string, text string")
    digest, = conversation_digests(format_conversations(talks)).collect()
    assert digest.loss_chars == len(gap) and digest.loss_sha256 == hashlib.sha256(gap[::-1].encode()).hexdigest()


def test_filters_judge_rows_without_ids(spark):
    docs, labels = toxic_corpus(spark)
    foul = docs.where("doc_id = 0").first().text
    clean = docs.where("doc_id = 1").first().text
    other = " ".join(f"other{n}" for n in range(30))
    extra = documents(spark, [(None, foul, "a"), (None, clean, "a"), (None, other, "a"), (None, other, "b"), (7, foul, "a")])
    both = docs.where("doc_id is not null").union(extra)
    calm = drop_toxic(both, labels)
    assert calm.schema == both.schema
    assert sorted(r.text for r in calm.where("doc_id is null").collect()) == sorted([clean, other, other])
    assert calm.where("doc_id = 7").count() == 1  # the toxic row goes, the clean one with its id stays
    kept = drop_near_duplicates(calm)
    assert [r.text for r in kept.where("doc_id is null").collect()] == [other]
    assert kept.where(kept.text == clean).count() == 1


def test_empty_tables(spark, scratch_dir):
    docs, labels = documents(spark, []), toxic_corpus(spark)[1]
    talks = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (toxicity_scores(docs, labels), drop_toxic(docs, labels), near_duplicate_groups(docs), drop_near_duplicates(docs),
                   mix_documents(docs), pack_documents(docs), conversation_digests(format_conversations(talks))):
        assert result.collect() == []
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []


def test_positions_and_attention_follow_each_conversation(spark):
    """Seen from its last turn, each conversation reads as if it stood alone."""
    rng = random.Random(12)
    talks = {c: [(("user", "assistant")[n % 2], f"text {rng.randrange(2)}") for n in range(rng.randint(1, 6))] for c in range(60)}
    rows = [(c, n, *turn) for c, turns in talks.items() for n, turn in enumerate(turns)]
    sequences = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), max_tokens=200)
    alone = {}
    for r in sequences.collect():
        for talk in r.conversations:
            last = r.turns[talk.last]
            seen = [i for span in [*last.attends, last] for i in range(span.start, span.end)]
            assert [r.positions[i] for i in seen] == list(range(len(seen)))
            said = tuple(talks.pop(talk.conv_id))
            assert alone.setdefault(said, [r.ids[i] for i in seen]) == [r.ids[i] for i in seen]
    assert not talks and len({str(ids) for ids in alone.values()}) == len(alone)
