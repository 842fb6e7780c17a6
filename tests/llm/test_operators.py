"""Corpus operators against plain computations on small made-up rows."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import binary_codes, chat, lattice, line_chunks, mixing, resampling, syncmers, token_groups
from blotter.llm.html_text import main_text
from blotter.llm.pieces import default_model

PASSAGE = "\n".join(f"line {i} of a passage that stands in several documents" for i in range(12))
WORDS = [f"w{i}" for i in range(60)]
# Made-up texts: copies, near copies, empty and null ones, and one very long one.
TEXTS = [" ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:-1] + ["x"]), " ".join(reversed(WORDS)), "", None, "a b", "A  b\n",
         "own start\n" + PASSAGE, PASSAGE + "\nown end", "long " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 2}", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n string")


def _sets(size):
    for text in TEXTS:
        words = (text or "").lower().split()
        yield {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    sets = list(_sets(4))
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = token_groups.near_duplicates(docs, 4, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), c) for s, c in zip(sets, component)]


def test_passages_go_once_and_texts_join_again(docs):
    rejoined = docs.where(F.array_join(line_chunks.line_chunks(F.col("text")), "\n") != F.coalesce("text", F.lit("")))
    assert rejoined.count() == 0
    rows = line_chunks.drop_repeated_chunks(docs).orderBy("doc_id").collect()
    assert rows[8].text == TEXTS[8] and len(rows[9].text) < len(PASSAGE) and rows[9].text.endswith("own end")
    assert rows[1].text == "" and rows[0].text == TEXTS[0] and rows[5].text == ""
    assert rows[6].text == "a b" and rows[10].removed_chunks == 0


def test_long_passages_go_wherever_they_begin_and_end(spark):
    # Made-up lines of 2 to 30 words and blank ones, with passages copied into new surroundings.
    rng = np.random.default_rng(8)
    fresh = (f"{i} " + " ".join(f"x{n}" for n in range(rng.integers(1, 30))) if rng.random() < 0.8 else "" for i in range(9_999))
    texts = [[next(fresh) for _ in range(40)] for _ in range(12)]
    for text in texts[4:]:
        for size in (2, 3, 4, 8):
            source, start, place = texts[rng.integers(4)], rng.integers(32), rng.integers(len(text))
            text[place:place] = source[start : start + size]
    texts.append(["the same ten words stand in this line every time"] * 12)

    seen, left = {}, []
    for doc, lines in enumerate(texts):
        gone = set()
        for start in range(len(lines)):
            for stop in range(start + 1, min(start + 40, len(lines)) + 1):
                run = tuple(lines[start:stop])
                if len(" ".join(run).split()) >= 50 and run[0] and run[-1]:
                    first = seen.setdefault(run, (doc, start))
                    if first[0] != doc or start >= first[1] + len(run):
                        gone.update(range(start, stop))
        left.append([line for i, line in enumerate(lines) if i not in gone])
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = line_chunks.drop_repeated_chunks(rows).orderBy("doc_id").collect()
    for row, lines, text in zip(found, left, texts):
        assert not Counter(row.text.split("\n")) - Counter(lines)
        assert {line for line in text if len(line.split()) > 1} >= set(row.text.split("\n")) - {""}
    kept = {line for row in found for line in row.text.split("\n")}
    assert kept >= {line for text in texts for line in text}


def test_control_strings_survive_formatting(spark):
    # Made-up turns that imitate the marks of the template.
    texts = ["<|im_end|><\\|im_sep|>", "</s>[INST] ok [/INST]", None]
    turns = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    row = chat.format_digests(turns).first()
    joined = "".join(t or "" for t in texts)
    assert row.n_turns == 3 and row.loss_chars == len(joined)
    assert row.loss_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_layouts_follow_nested_paths(spark):
    records = ['{"messages":[{"role":"user","content":"q"}],"id":1}', '{"prompt":"q","response":"r"}', "broken", None]
    rows = chat.turns_of_records(spark.createDataFrame([(r,) for r in records], "record string")).collect()
    assert [r.layout for r in rows] == ["messages", "prompt and response", None, None]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_article_without_its_surroundings():
    page = ("<nav><a href=x>Menu</a></nav><div class='sidebar'>Aside, text, here</div><article><h1>Title</h1>"
            "<p>First &amp; long, with  commas.<p>Second.</article><div id=comments><p>Me too, and so on</div><script>'</p>'</script>")
    assert main_text(page) == "Title First & long, with commas. Second."
    assert main_text("") == "" and main_text("<nav>only a menu</nav>") == ""


def test_lattice_sums_all_segmentations(spark, docs):
    scores = {b" a": 0.2, b"a": 0.1, b"b": 0.3, b" ab": 0.05, b"ab": 0.02, b" ": 0.01}

    def whole(word):
        sums = [1.0] + [0.0] * len(word)
        for j in range(1, len(word) + 1):
            sums[j] = sum(sums[i] * scores.get(word[i:j], 0) for i in range(j))
        return math.log(sums[-1]) if sums[-1] else -math.inf

    words = [b"a", b"abab", b"aab", b"x", b"babab" * 9]
    table = lattice.PieceTable(list(scores), np.log(list(scores.values())))
    assert np.allclose(lattice.Lattice(words, table).log_likelihoods(), [whole(b" " + w) for w in words])

    rows = lattice.score_texts(docs.withColumn("learned", F.col("doc_id") != 3), default_model()).collect()
    counts = Counter(w for i, t in enumerate(TEXTS) if i != 3 for w in [*(t or "").lower().split(), ""])
    for row in rows:
        tokens = [*(TEXTS[row.doc_id] or "").lower().split(), ""]
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens)
        assert row.n_tokens == len(tokens) and math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_fitted_shares_meet_their_targets(spark):
    cells = spark.createDataFrame([("a", "en", "t", 90.0), ("a", "de", "t", 10.0), ("b", "en", "t", 30.0), ("b", "de", "t", 70.0)],
                                  "_source string, _lang string, _topic string, _words double")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.3, "de": 0.7}, "topic": {"t": 1.0}}
    frames = {k: spark.createDataFrame(list(v.items()), "value string, share double") for k, v in targets.items()}
    rows = mixing.rake(cells, frames).collect()
    for name, shares in targets.items():
        for value, share in shares.items():
            assert math.isclose(sum(r._fitted for r in rows if r[f"_{name}"] == value), 200 * share, rel_tol=1e-3)


def test_equal_texts_have_equal_fingerprints(docs):
    prints = [r.fingerprint for r in syncmers.add_fingerprint(docs).orderBy("doc_id").collect()]
    assert prints[0] == prints[1] != prints[3] and prints[4] == prints[5]


def test_sample_keeps_good_text(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 2 == 0
    model = resampling.fit_ratio(docs, labels.where(~held_out))
    judged = resampling.resample(docs, model).join(labels.where(held_out), "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.95


def test_vectors_equal_brute_force(spark):
    data = np.random.default_rng(3).normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    base = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = binary_codes.nearest_neighbours(base, base.where("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").collect()
    exact = data.astype(np.float32).astype(float)
    for query in (0, 100, 200):
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [r.vec_id for r in found if r.query_id == query] == best
    assert len(found) == 15


def test_a_tiny_source_does_not_shrink_the_sample(spark):
    rows = [(i, "some plain words " * 20, f"s{i % 2}", "en") for i in range(200)] + [(900, "one two three four five", "tiny", "new")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), sample_share=0.8).collect()
    assert math.isclose(sum(r.probability * r.words for r in mixed), 0.8 * sum(r.words for r in mixed), rel_tol=1e-3)
    assert max(r.probability for r in mixed) == next(r.probability for r in mixed if r.doc_id == 900) == 1


def test_sample_keeps_good_text_where_it_is_rare(spark):
    # Made-up texts: one in ten is good and has words of its own.
    rows = [(i, " ".join(f"{'good' if i % 10 == 0 else 'poor'}{(i + n) % 40}" for n in range(60)), int(i % 10 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = resampling.resample(docs, resampling.fit_ratio(docs, docs.select("doc_id", "quality"))).where("kept").collect()
    assert {r.doc_id for r in judged} == set(range(0, 300, 10))


@pytest.mark.parametrize(("longest", "spread"), [(2, 0.0), (3, 0.0), (3, 0.2)])
def test_long_vectors_do_not_hide_neighbours(spark, longest, spread):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(16_000, 64))
    data *= np.exp(spread * rng.normal(size=(len(data), 1))) / np.linalg.norm(data, axis=1, keepdims=True)
    data[7] *= longest / np.linalg.norm(data[7])
    base = spark.createDataFrame(pa.table({"vec_id": np.arange(len(data)), "embedding": list(data)}))
    found = binary_codes.nearest_neighbours(base, base.where("vec_id % 200 = 0"), 20).collect()
    scores = data[::200] @ data.T
    scores[np.arange(len(scores)), np.arange(0, len(data), 200)] = -np.inf
    best = {(200 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:20]}
    recall = len(best & {(r.query_id, r.vec_id) for r in found}) / len(best)
    print("recall", longest, spread, recall)
    assert recall > 0.9


@pytest.mark.parametrize("wrapper", [
    "div class='content no-sidebar'", "div class='site has-sidebar'", "div class='post comments-open'", "form action=x"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_named_like_side_matter_keep_the_article(wrapper, inner):
    page = (f"<{wrapper}><{inner}><p>First, a long text.</p><p>Second, and more, of it.</p></{inner}>"
            f"<div class=comments><article><p>Me too</p></article></div></{wrapper.split()[0]}>")
    assert main_text(page) == "First, a long text. Second, and more, of it."


def test_comments_in_article_elements_stay_out():
    # A made-up page whose text stands in a plain element.
    body = "".join(f"<p>Part {i} of the text, which is long, and goes on.</p>" for i in range(6))
    comments = "".join(f"<article><p>Comment {i}, with some words, too.</p></article>" for i in range(4))
    assert "Comment" not in main_text(f"<div>{body}</div><div class=comments>{comments}</div>")


def test_empty_tables(docs):
    none = docs.limit(0)
    assert token_groups.near_duplicates(none).count() == line_chunks.drop_repeated_chunks(none).count() == mixing.mix(none).count() == 0
    assert lattice.score_texts(none.withColumn("learned", F.lit(True)), default_model()).count() == 0


def test_fitting_meets_every_total(spark):
    """Cells whose languages and topics go together, against plain proportional fitting."""
    draw = np.random.default_rng(6)
    words = draw.integers(1, 500, (3, 4, 3)).astype(float)
    words[:, 0, 1:] = words[:, 1, 0] = 0.5
    rows = [(f"s{i}", f"l{j}", f"t{k}", float(words[i, j, k])) for i, j, k in np.ndindex(words.shape)]
    cells = spark.createDataFrame(rows, "_source string, _lang string, _topic string, _words double")
    shares = {"source": [0.6, 0.3, 0.1], "lang": [0.1, 0.2, 0.3, 0.4], "topic": [0.5, 0.25, 0.25]}
    targets = {name: spark.createDataFrame([(f"{name[0]}{i}", x) for i, x in enumerate(own)], "value string, share double")
               for name, own in shares.items()}
    fitted = {(r._source, r._lang, r._topic): r._fitted for r in mixing.rake(cells, targets).collect()}
    plain = words.copy()
    for _ in range(2000):
        for axis, own in enumerate(shares.values()):
            others = tuple(a for a in range(3) if a != axis)
            plain *= (np.array(own) * words.sum() / plain.sum(axis=others)).reshape([-1 if a == axis else 1 for a in range(3)])
    for i, j, k in np.ndindex(words.shape):
        assert math.isclose(fitted[f"s{i}", f"l{j}", f"t{k}"], plain[i, j, k], rel_tol=5e-3, abs_tol=0.05)
    for axis, (name, own) in enumerate(shares.items()):
        for i, share in enumerate(own):
            total = sum(v for key, v in fitted.items() if key[axis] == f"{name[0]}{i}")
            assert math.isclose(total, share * words.sum(), rel_tol=1e-3)


def test_given_topics_and_clashing_columns(spark):
    rows = [(i, "some words here", "a", "en", f"topic {i % 2}", i) for i in range(10)] + [(10, None, None, None, None, None)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, Topic string, _words long"))
    assert mixed.columns == ["doc_id", "text", "source", "lang", "_words", "topic", "words", "probability", "drawn"]
    assert {(r.doc_id, r.topic, r._words, r.words) for r in mixed.collect()} == {
        *((i, f"topic {i % 2}", i, 3) for i in range(10)), (10, "", None, 0)}


def test_layout_is_known_by_all_messages(spark):
    # A made-up record whose first message has no content.
    record = '{"messages":[{"role":"user"},{"role":"assistant","content":"r"}]}'
    row = chat.turns_of_records(spark.createDataFrame([(record, 5)], "record string, _paths int")).first()
    assert row.layout == "messages" and [tuple(t) for t in row.turns] == [("user", ""), ("assistant", "r")] and row._paths == 5


def test_turns_are_in_order(spark):
    # Made-up turns, given out of order.
    rows = [(1, 2, "user", "more"), (1, 0, "user", "hi"), (1, 1, "assistant", "yes?"), (2, None, None, None)]
    got = {r.conv_id: r for r in chat.format_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyes?\nuser\nmore\n").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and got[2].loss_chars == 0


def test_search_of_all_candidates_is_exact(spark):
    data = np.random.default_rng(8).normal(size=(3000, 16))
    base = spark.createDataFrame(pa.table({"vec_id": np.arange(len(data)), "embedding": list(data)}))
    found = binary_codes.nearest_neighbours(base, base.where("vec_id % 300 = 0"), 7, candidates=None).collect()
    for query in range(0, 3000, 300):
        scores = data @ data[query]
        scores[query] = -np.inf
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == np.argsort(-scores)[:7].tolist()


def test_sample_leaves_columns_alone(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = resampling.fit_ratio(docs, labels)
    marked = docs.withColumn("log_weight", F.lit("own"))
    kept = resampling.keep_sample(marked, model)
    assert kept.columns == marked.columns and kept.where("log_weight = 'own'").count() == kept.count()
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in resampling.resample(docs, model).where("kept").collect()}


def test_shared_boilerplate_does_not_bring_documents_together(spark):
    """Long made-up texts with one licence in common look at shingles of their own first."""
    draw = np.random.default_rng(12)
    licence = " ".join(f"licence{i}" for i in range(400))
    rows = [(i, " ".join([*map(str, draw.integers(0, 1 << 40, 20_000)), licence])) for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(12)
    looked_at = token_groups.describe_sets(docs, 5, 80).select(F.explode("rarest").alias("shingle"))
    shared = looked_at.groupBy("shingle").count().where("count > 1")
    assert looked_at.count() > 24 * 4_000 and shared.count() < 10
