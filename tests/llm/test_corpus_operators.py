"""Corpus operators against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group, packed_sequences
from quarry.llm.components import connected_components
from quarry.llm import decontamination
from quarry.llm.decontamination import contamination_report, decontaminate
from quarry.llm.html_extraction import extract_main_text, main_text
from quarry.llm.language_id import identify_languages, training_texts
from quarry.llm.line_dedup import without_repeated_lines
from quarry.llm.packing import best_fit_plan, pack
from quarry.llm.quality_classifier import keep_good_documents, score_quality, training_sample
from quarry.llm.quality_rules import apply_quality_rules
from quarry.llm.simhash import near_duplicate_groups
from quarry.llm.substring_dedup import remove_repeated_passages
from quarry.llm.token_files import ShardReader, pack_bits, read_token_files, unpack_bits, write_token_files
from quarry.llm.tokens import text_encoder
from quarry.session import scratch_dir

# Made-up words: texts share passages, repeat themselves, and include odd rows.
RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abdeinorst", k=RANDOM.randint(2, 7))) for _ in range(900)]


def prose(n: int, line: int = 12) -> str:
    words = RANDOM.choices(WORDS, k=n)
    return "\n".join(" ".join(words[i : i + line]).capitalize() + "." for i in range(0, n, line))


PASSAGE = prose(80)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sample_rows() -> list[tuple]:
    texts = [prose(RANDOM.randint(60, 300)) for _ in range(14)]
    texts += [texts[0], texts[1] + " more", prose(40) + "\n" + PASSAGE + "\n" + prose(30), prose(7) + "\n" + PASSAGE, PASSAGE]
    texts += ["", "   \n\t ", None, "Ünïcode ñandú Straße 12,5 it's", "one", prose(6000), "same same " * 60, "7 % $ # ! " * 30]
    rows = [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[2], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return sample_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def bag(df, *columns: str) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_encoder_equals_tokenizer():
    encoder = text_encoder()
    for text in ["", " \n", "It's 5,5. <|endoftext|> <|ENDOFTEXT|>", "J̌a İstanbul ΣΑΣ\x1cy\u0085z q", "x" * 4000, prose(500)]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == ids


def test_packing_places_every_token_once(docs, rows, no_docs):
    packed = pack(docs, capacity=256, with_ids=True).toPandas()
    encoder = text_encoder()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 256)):
            expected[(doc_id, piece, at, tuple(ids[at : at + 256]))] += 1
    found = Counter((None if np.isnan(r.doc_id) else int(r.doc_id), r.piece, r.start, tuple(r.ids)) for r in packed.itertuples())
    assert found == expected
    for _, own in packed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 256
    assert packed["sequence_id"].nunique() <= 1.1 * packed["length"].sum() / 256 + 1
    assert pack(no_docs).count() == 0


def test_sequences_hold_a_limited_number_of_documents(spark):
    docs = spark.createDataFrame([(i, "one") for i in range(150)], "doc_id long, text string")
    packed = packed_sequences(spark, docs, "")
    assert sorted(r["count"] for r in packed.groupBy("sequence_id").count().collect()) == [22, 64, 64]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths, counts = np.array([3, 10, 25, 60, 99]), np.array([500, 40, 33, 20, 5])
    plan = best_fit_plan(lengths, counts, 100, max_documents=6, max_attention=5_000 * 2, weights=(1, 1, 1), rule=rule)
    bins: dict[int, list[int]] = {}
    for r in plan.itertuples():
        for k in range(r.pieces):
            bins.setdefault(r.sequence_id + k // r.per_sequence, []).append(r.length)
    assert Counter(x for own in bins.values() for x in own) == dict(zip(lengths.tolist(), counts.tolist()))
    assert all(sum(b) <= 100 and len(b) <= 6 and sum(x * x for x in b) <= 10_000 for b in bins.values())


def test_repeated_passages(docs, rows, no_docs):
    window, first = 10, {}
    known = [(d, words_of(t)) for d, t, *_ in rows if d is not None]
    for d, words in known:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, d), d)
    expected = Counter()
    for d, t, *_ in rows:
        words = words_of(t)
        gone = set()
        for i in range(len(words) - window + 1):
            if d is not None and first[tuple(words[i : i + window])] < d:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[(d, len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())] += 1
    assert bag(remove_repeated_passages(docs, window), "doc_id", "n_words", "n_removed", "kept_text", "kept_sha256") == expected
    assert remove_repeated_passages(no_docs).count() == 0


def test_repeated_lines(docs, rows, no_docs):
    seen, removed = set(), {}
    for d, t in sorted({(d, t) for d, t, *_ in rows if d is not None and t is not None}):
        lines = t.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for a, b in zip(full, full[1:]):
            pair = (lines[a].strip(" "), lines[b].strip(" "))
            if pair in seen:
                gone |= {a, b}
            seen.add(pair)
        removed[(d, t)] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(full), len(gone))
    clash = docs.withColumnsRenamed({"source": "removed", "lang": "rank"})  # names the operator uses itself
    found = without_repeated_lines(clash)
    assert found.columns == [*clash.columns, "n_lines", "n_removed"]
    assert bag(found.where("doc_id is not null and text is not null"), "doc_id", "text", "n_lines", "n_removed") == Counter(
        (d, *removed[(d, t)]) for d, t, *_ in rows if d is not None and t is not None
    )
    assert without_repeated_lines(no_docs).count() == 0


def test_repeated_lines_of_a_long_text(spark):
    lines = [f"line {i}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["new", *lines, "", "end"]))], "doc_id long, text string")
    found = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert found[1].text == "\n".join(lines) and found[1].n_removed == 0
    assert (found[2].text, found[2].n_lines, found[2].n_removed) == ("new\n\nend", 20_002, 20_000)


def test_a_long_line_is_a_run(spark):
    long, short = " ".join(WORDS[:50]), " ".join(WORDS[:49])
    texts = [f"a\n{long}\nb\n{short}\nc", f"d\n {long}\ne\n{short}\nf", long, short]
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {
        0: (texts[0], 0), 1: (f"d\ne\n{short}\nf", 1), 2: ("", 1), 3: (short, 0)
    }


@pytest.mark.parametrize("broadcast_windows", [500_000, 0])
def test_benchmark_passages(spark, docs, rows, no_docs, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    items = [(1, " ".join(PASSAGE.split()[5:30]).upper()), (2, "Ünïcode ñandú"), (3, ""), (4, None), (None, "one"), (1, PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def normal(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    windows: dict[tuple, set] = {}
    for item, text in items:
        words = normal(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).update({str(item)} if item is not None else set())
    expected, clean = Counter(), Counter()
    for d, t, *_ in rows:
        words, hit, found = normal(t), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[(d, len(words), len(hit), len(found), digest, bool(hit))] += 1
        clean[(d, t)] += not hit
    report = contamination_report(docs, benchmark)
    assert bag(report, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    clash = docs.withColumnsRenamed({"source": "hit_words", "lang": "items"})
    assert bag(decontaminate(clash, benchmark), "doc_id", "text") == +clean
    spans = decontaminate(clash, benchmark, remove="spans")
    assert spans.columns == clash.columns and spans.count() == len(rows)
    assert not contamination_report(spans.where("text <> 'x'"), benchmark.where("item_id = 2")).where("contaminated").count()
    assert contamination_report(no_docs, benchmark).count() == 0
    assert not contamination_report(docs, benchmark.limit(0)).where("contaminated").count()


def test_near_duplicates(docs, rows, no_docs):
    def fingerprint(text):
        words = words_of(lower_ascii(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(d, fingerprint(t)) for d, t, *_ in rows]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            group[i] = min(group[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 4)
    names = {g: min((d for (d, _), own in zip(prints, group) if own == g and d is not None), default=None) for g in group}
    expected = Counter((d, f"{f:016x}", names[g]) for (d, f), g in zip(prints, group))
    assert bag(near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id") == expected
    assert near_duplicate_groups(no_docs).count() == 0


def test_one_document_of_each_group_stays(spark):
    a, b, c = prose(100), prose(100), prose(100)
    rows = [(7, a), (3, a), (3, a), (None, a), (None, b), (None, b), (3, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert bag(one_of_each_group(spark, docs, ""), "doc_id", "text") == Counter([(3, a), (None, b), (3, c)])


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).where("b <> 20")
    assert bag(connected_components(edges), "node", "component") == Counter((i, 0 if i <= 20 else 21) for i in range(41))


def test_quality_rules(docs, rows, no_docs):
    found = {r.doc_id: r for r in apply_quality_rules(docs).where("doc_id is not null").collect()}
    for d, t, *_ in rows:
        if d is None:
            continue
        words = words_of(t)
        counts = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if counts[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        r = found[d]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert found[0].kept and found[5].kept
    assert apply_quality_rules(no_docs).count() == 0


def test_quality_rules_do_not_depend_on_the_split(spark):
    texts = spark.createDataFrame([(i, prose(150), "en" if i % 8 else "xx") for i in range(80)], "doc_id long, text string, lang string").cache()
    columns = ["doc_id", "kept", "class_distance", "word_distance"]
    assert bag(apply_quality_rules(texts.repartition(40)), *columns) == bag(apply_quality_rules(texts.coalesce(1)), *columns)


def test_quality_classifier_tells_noise_from_prose(spark, no_docs):
    noise = ["### $$$ " * 60, "Again " * 90, " | ".join(WORDS[:80]).upper()]
    rows = [(i, noise[i % 3] if i % 5 == 0 else "The " + prose(120) + " of the and to in the that is"* 2) for i in range(200)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in score_quality(docs).collect()}
    right = sum(kept[i] == (i % 5 != 0) for i in range(200))
    assert right >= 190
    assert keep_good_documents(docs).count() == sum(kept.values())
    assert score_quality(no_docs).count() == 0


def test_languages(spark, no_docs):
    # two made-up languages with different letters
    texts = [(i, " ".join("".join(RANDOM.choices("aeiklmno" if i % 2 else "uyrstzgh", k=5)) for _ in range(30)), "xa" if i % 2 else "xb") for i in range(120)]
    docs = spark.createDataFrame([*texts, (500, None, "xa"), (501, "12 !!", "xb"), (None, texts[1][1], None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 60")).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in texts[60:]) >= 58
    assert found[500].lang_pred == found[501].lang_pred == "und" and found[None].lang_pred == "xa"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(docs, no_docs).collect()} == {"und"}


def test_training_takes_copies_of_a_text_once(spark):
    texts = [prose(20) for _ in range(30)]
    docs = spark.createDataFrame([(t, "xa") for t in texts + texts[:1] * 500], "text string, lang string")
    assert training_texts(docs) == sorted(("xa", t) for t in texts)
    assert bag(training_sample(docs.select("text")), "text") == Counter((t,) for t in texts)


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies on this site, please accept all of them now</div>"
        "<article><h1>Title &amp; more</h1><p>First   long paragraph of\n the article, with <b>bold<br>text.<p>Short.</p>"
        "<form><input><button>Send</button></form><div id=comments><p>A reader says much about this article here.</p></div></article>"
        "<aside><p>Other stories that you may like to read today</p></aside><footer>&copy; us</footer></body></html>"
    )
    expected = "Title & more\n\nFirst long paragraph of the article, with bold text.\n\nShort."
    assert main_text(page) == expected
    assert main_text("<div><p>Only a plain paragraph of text</p></div>") == "Only a plain paragraph of text"
    pages = spark.createDataFrame([(1, "u", page), (1, "u", page), (2, None, None), (None, "v", ""), (3, "w", "<nav>x</nav>")], "page_id long, url string, html string")
    assert bag(extract_main_text(pages), "page_id", "text", "n_chars") == Counter(
        {(1, expected, len(expected)): 2, (2, "", 0): 1, (None, "", 0): 1, (3, "", 0): 1}
    )


@pytest.mark.parametrize("wrapper", [
    "div class='content-sidebar-wrap'", "div class='has-sidebar'", "div class='site no-comments'", "div class='sidebar-layout'", "form id=page"
])
def test_main_text_inside_a_page_wrapper(wrapper):
    text = "A plain paragraph of the article, long enough to count as text."
    end = wrapper.split()[0]
    parts = "<div class='comments-area'><p>A reader says much about this article here.</p></div><footer><article>Imprint</article></footer>"
    assert main_text(f"<body><{wrapper}><article><p>{text}</article>{parts}</{end}></body>") == text
    if wrapper != "div class='sidebar-layout'":
        assert main_text(f"<body><{wrapper}><div><p>{text}</div>{parts}</{end}></body>") == text
    assert main_text(f"<div><p>{text}</div><form><p>Your name and address</p></form>") == text


@pytest.mark.parametrize("longest", [300, 3_000, 10_000, 60_000])
def test_main_text_beside_a_very_long_paragraph(longest):
    paragraphs = [f"{i} ".ljust(longest if i == 30 else 300, "x") for i in range(60)]
    page = "<ul><li><a>Home</a><li><a>News</a></ul>" + "".join(f"<div><p>{p}</p></div>" for p in paragraphs)
    assert main_text(page).split("\n\n")[-60:] == paragraphs


def test_main_text_keeps_headings_with_anchors():
    words = ["related-work", "search-methods", "social-impact", "comments"]
    parts = "".join(f"<h2 id='{w}'>About {w}</h2><p id='{w}-1'>Some text on {w}, as long as paragraphs are.</p>" for w in words)
    found = main_text(f"<article>{parts}<div id=comments><p>A reader says much about this article.</p></div></article>")
    assert found.split("\n\n") == [t for w in words for t in (f"About {w}", f"Some text on {w}, as long as paragraphs are.")]


def test_main_text_keeps_short_blocks_between_long_ones():
    long = "A long paragraph of the article, with many words that make it plain text. " * 4
    blocks = [long.strip(), *[f"Short {i}." for i in range(6)], long.strip(), "So it ends.", long.strip()]
    menu = "<div><a href=x>Home</a> <a href=y>News</a></div>"
    page = menu + menu.join(f"<div><p>{b}</p></div>" for b in blocks) + menu
    assert main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize("tags", ["<b>", "<div>", "<p><b>", "<li><i>x", "</b>", "<b></i>"])
def test_main_text_of_many_unclosed_tags(tags):
    begin = time.process_time()
    assert "The text." in main_text(f"<li><div><p>The text.{'<b>' * 20_000}{tags * 50_000}")
    assert time.process_time() - begin < 5


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64).astype("<u4")
    packed = pack_bits(ids, bits)
    assert len(packed) == -(-1003 // 8) * bits and (unpack_bits(packed, 1003, bits) == ids).all()


def test_token_files(spark, docs, rows, no_docs):
    folder = f"{scratch_dir(spark, 'tokens')}/files"
    write_token_files(docs, folder)
    found = sorted(read_token_files(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    order = [r.doc_id for r in found]
    assert order == [None] * 2 + sorted(d for d, *_ in rows if d is not None)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    encoder = text_encoder()
    texts = {d: t for d, t, *_ in rows}
    for r in found[2:]:
        ids = encoder.tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert r.ids == ids and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    content = spark.read.format("binaryFile").load(folder).where("length > 0").orderBy("path").first().content
    reader = ShardReader(bytes(content))
    assert (reader.read(3, 20) == reader.read(0, reader.ids)[3:23]).all()
    empty = f"{scratch_dir(spark, 'tokens')}/files"
    write_token_files(no_docs, empty)
    assert read_token_files(spark, empty).count() == 0


def test_token_files_stay_small_when_rows_share_an_id(spark):
    texts = [prose(30) for _ in range(300)]
    folder = f"{scratch_dir(spark, 'tokens')}/files"
    write_token_files(spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string"), folder, file_ids=500)
    found = read_token_files(spark, folder, with_ids=True).orderBy("start").collect()
    encoder = text_encoder()
    expected = [np.frombuffer(ids, "<u4").tolist() + [2] for ids in encoder.encode(texts)]
    assert sorted(r.ids for r in found) == sorted(expected)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    files = [ShardReader(bytes(r.content)) for r in spark.read.format("binaryFile").load(folder).where("length > 0").collect()]
    assert max(f.ids for f in files) < 500 + max(map(len, expected)) and len(files) >= sum(map(len, expected)) / 1000
