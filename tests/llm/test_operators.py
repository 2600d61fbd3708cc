"""The training-data operators against brute force, round trips and hand-made rows.

All texts, pages and insults here are made up for the tests.
"""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from marketgrid.llm import (alignment, compression, decontamination, extraction, packing, repeats, simhash, token_store,
                            toxicity, url_rules)
from marketgrid.llm.components import components
from marketgrid.llm.elias_fano import EliasFano
from marketgrid.llm.tokens import WordEncoder, default_tokenizer
from marketgrid.session import run_folder

WORDS = [a + b + c for a in ("ba", "ko", "li", "mu", "re") for b in ("na", "so", "ti", "ve") for c in ("", "n", "sh", "rt")]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


PASSAGE = prose("passage", 80)
ODD = [(None, None), (1, None), (2, ""), (3, " \n "), (4, "one"), (4, "one"), (None, PASSAGE), (5, "é ß 😀 " * 3)]


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_compression_rejects_repetition_and_keeps_prose(documents):
    rows = [(i, prose(i, 300)) for i in range(30)] + [(90, "the same words again and again. " * 60), (91, "short text")]
    judged = by_id(compression.judge_compression(documents(*rows)))
    assert all(judged[i].kept for i in range(30))
    assert judged[90].base_failed and judged[91].base_failed
    assert (judged[91].n_words, judged[91].word_chars) == (2, 9)
    assert judged[90].n_repeat_words == 360


def test_compression_limits_come_from_distinct_sound_texts(documents):
    rng = random.Random("few")
    sound = [(i, prose(i, 190)) for i in range(40)]
    # Of few words, so that it compresses too well, but without a repeated stretch.
    monotonous = (99, " ".join(rng.choice(WORDS[:12]) for _ in range(215)))
    # Made-up junk of about the same length.
    junk = [(100 + i, f"{i} " + "the same words again and again. " * 34) for i in range(30)]
    judged = by_id(compression.judge_compression(documents(*sound, monotonous, *junk)))
    assert judged[100].base_failed and not judged[99].base_failed
    assert all(judged[i].kept for i in range(40)) and not judged[99].kept

    # The limits are the same however many copies one text has.
    table = documents(*sound, monotonous, *[(200 + i, monotonous[1]) for i in range(300)])
    judged = by_id(compression.judge_compression(table))
    assert all(judged[i].kept for i in range(40)) and not judged[99].kept and not judged[200].kept


def test_noise_at_the_end_of_a_text_is_found(documents):
    rng = random.Random("noise")
    # Made-up noise: random letters in words of eight.
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=8)) for _ in range(440))
    long, short = prose("long", 10_000), prose("short", 1_100)
    long = long[:len(long) // 4096 * 4096]
    rows = [(i, prose(i, 1_000)) for i in range(30)] + [(90, long), (91, long + noise), (92, short[:4_000] + noise[:3_500])]
    judged = by_id(compression.judge_compression(documents(*rows)))
    assert judged[90].kept and not judged[91].kept
    assert judged[91].chunk_low < 0.8 * judged[90].chunk_low
    assert judged[92].chunk_low < 0.8 * judged[90].chunk_low and not judged[92].kept


def test_limits_of_chunks_come_from_all_chunks(documents):
    rng = random.Random("chapters")

    def plain(words):
        return " ".join(rng.choice(WORDS[:40]) for _ in range(words))

    def rich(words):
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(words))

    # Made-up texts whose second half has far more different words than the first.
    judged = by_id(compression.judge_compression(documents(*[(i, plain(2_200) + " " + rich(2_200)) for i in range(30)])))
    assert judged[0].chunk_high > 1.5 * judged[0].chunk_low
    assert all(row.kept for row in judged.values())


def test_repeats_equal_brute_force(documents, monkeypatch):
    texts = [PASSAGE, prose(1, 60) + PASSAGE + prose(2, 60), "x" * 700, prose(3, 100), PASSAGE[50:400], "é" * 150, None, "",
             prose(3, 100)]
    table = documents(*enumerate(texts))
    data = [(text or "").encode() for text in texts]
    seen = {}
    for text in data:
        for at in range(len(text) - 199):
            seen[text[at:at + 200]] = seen.get(text[at:at + 200], 0) + 1
    expected = []
    for text in data:
        covered = np.zeros(len(text), bool)
        for at in range(len(text) - 199):
            if seen[text[at:at + 200]] > 1:
                covered[at:at + 200] = True
        expected.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
    for full in (repeats.FULL_KEY, 0):  # all keys in one task, then all string by string
        monkeypatch.setattr(repeats, "FULL_KEY", full)
        assert [bytes(row.kept) for _, row in sorted(by_id(repeats.cut_repeats(table)).items())] == expected


def test_copies_of_a_text_are_stored_as_places_of_its_pieces(documents, monkeypatch):
    written, stored = {}, repeats.stored

    def noted(df, name):
        written[name] = stored(df, name)
        return written[name]

    monkeypatch.setattr(repeats, "stored", noted)
    monkeypatch.setattr(repeats, "FULL_KEY", 20)
    cut = repeats.cut_repeats(documents(*[(i, PASSAGE) for i in range(60)]).coalesce(1))
    assert all(bytes(row.kept) == b"" for row in cut.collect())
    found = written["repeat-pieces"].toPandas()
    assert len(found) < 60 * len(PASSAGE) / 10
    assert 0 < sum(len(piece) for piece in found.piece if piece is not None) < 10 * len(PASSAGE)


def test_toxicity_tolerates_endings_and_inserted_characters():
    toxic = [prose(i, 40) + " " + ("glorpnik", "zwurbel")[i % 2] + ("", "s", "ed", "ing")[i % 4] + " " + prose(-i, 30)
             for i in range(60)]
    model = toxicity.train(toxic, [prose(1000 + i, 80) for i in range(80)])
    scorer = toxicity._Scorer(model)
    new = [prose(5000, 50) + " glorpnikish", prose(5001, 50) + " zwu-rbel", prose(5002, 50), prose(5003, 3000)]
    assert (model.probability(scorer.worst(new)) >= 0.5).tolist() == [True, True, False, False]


def test_a_letter_put_in_hides_no_insult():
    insults = ("glorpnik", "zwurbel", "quaxdolf")
    toxic = [prose(i, 40) + " " + insults[i % 3] + ("", "s")[i % 2] + " " + prose(-i, 30) for i in range(90)]
    model = toxicity.train(toxic, [prose(1000 + i, 80) for i in range(90)])
    rng = random.Random("put in")
    hidden = [f"ko li {word[:at]}{rng.choice('aeixyz')}{word[at:]} mu" for word in insults for at in range(1, len(word)) for _ in range(3)]
    assert (model.probability(toxicity._Scorer(model).worst(hidden)) >= 0.5).mean() > 0.95
    assert (model.probability(toxicity._Scorer(model).worst([prose(9000 + i, 60) for i in range(50)])) < 0.5).all()


def test_texts_are_scored_by_the_sentences_of_training():
    toxic = [prose(i, 40) + " glorpnik " + prose(-i, 30) for i in range(60)]
    model = toxicity.train(toxic, [prose(1000 + i, 80) for i in range(80)])
    insult = "ba glorpnik ko li"
    texts = [insult.replace(" ", "\t"), insult, f"{prose(1, 7)}. {insult}", f"- {insult}\r\n\n* * *\n{prose(2, 45)}",
             prose(3, 300).replace(" ", "\xa0\n", 20), "\t".join([prose(4, 25), "!", prose(5, 12)]), "...", "one"]
    expected = [max((model.word_scores(sentence).sum() for sentence in toxicity.sentences(text, {})), default=0) for text in texts]
    assert np.allclose(toxicity._Scorer(model).worst(texts), expected)
    assert (model.probability(np.array(expected[:4])) >= 0.5).all()


def test_toxicity_of_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id bigint, toxic int")
    table = documents(*ODD)
    rows = toxicity.judge_toxicity(table, toxicity.train_on(table, labels)).collect()
    assert len(rows) == len(ODD) and all(0 <= row.score <= 1 for row in rows)
    assert toxicity.judge_toxicity(table.limit(0), toxicity.train_on(table.limit(0), labels)).count() == 0


def test_page_text_keeps_the_article_only():
    page = ("<head><title>T &amp; T</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We bake</div>"
            "<article><h1>A&nbsp;title</h1><p>First   <b>part</b><br>goes on<div class=ad>Buy</div><p>&lt;Second&gt;</article>"
            "<section id='comments'><p>Nice read</p></section><script>var x = '<p>no</p>'</script><footer>(c)</footer>")
    assert extraction.main_text(page) == "A title\n\nFirst part goes on\n\n<Second>"
    plain = "<div><a>Home</a> <a>News</a></div><h1>Title</h1><div>" + PASSAGE + "</div><p>End</p><form>Search</form>"
    assert extraction.main_text(plain) == f"Title\n\n{PASSAGE}\n\nEnd"
    assert extraction.main_text("") == "" and extraction.main_text("<p") == ""


@pytest.mark.parametrize(("page", "text"), [
    # A class that says what an element has or lacks, and one around most of the text.
    ("<div class='content has-sidebar'><article><h1>T</h1><p>{0}</p></article></div>", "T\n\n{0}"),
    ("<article class='post share-enabled'><p>{0}</p></article>", "{0}"),
    ("<main class='no-comments'><p>{0}</p></main>", "{0}"),
    ("<div id='share-wrapper'><p>{0}</p></div><div class='comments'><p>{0} {0}</p></div>", "{0}"),
    ("<article><p>Short.</p></article><div class='sidebar'><p>{0}</p></div>", "Short."),
    # End tags that may be missing.
    ("<article><p>{0}<p class=share>Share it<p>{0}</article>", "{0}\n\n{0}"),
    ("<article><p>{0}<ul><li class=ad>Buy<li>One<li>Two</ul>End</article>", "{0}\n\nOne\n\nTwo\n\nEnd"),
    ("<article><table><tr><td class=ad>Buy<td>{0}<tr><td>Two</table></article>", "{0}\n\nTwo"),
    # End tags without an element, and formatting that ends too late.
    ("</div></p><article></span><p><b>{0}</p></b></nav><p>End</article>", "{0}\n\nEnd"),
    ("<article><h1>Heading</h1>" + "<div class=ad>Buy</div>" * 3 + "<p>{0}</p></article>", "Heading\n\n{0}"),
    ("<article><p>{0} so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "{0} so x=2 holds."),
])
def test_common_markup_keeps_its_text(page, text):
    assert extraction.main_text(page.format(PASSAGE)) == text.format(PASSAGE)


def test_pages_of_odd_rows(spark):
    long = f"<article><p>{PASSAGE}" * 9_000
    pages = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (None, "u", "", "x"), (2, "u", long, "x"),
                                   (3, "u", "<div>" * 90_000 + "</span>" * 9_000 + PASSAGE, "x")],
                                  "page_id bigint, url string, html string, text string")
    found = [tuple(row) for row in extraction.extract_pages(pages).collect()]
    assert found[:3] == [(1, None, "", 0), (1, None, "", 0), (None, "u", "", 0)]
    assert found[3][2:] == ("\n\n".join([PASSAGE] * 9_000), 9_000 * (len(PASSAGE) + 2) - 2) and found[4][2] == PASSAGE
    assert extraction.extract_pages(pages.limit(0)).count() == 0


def test_article_elements_are_only_a_hint():
    teaser = "<article><h2>Read on</h2><p>A teaser.</p></article>"
    story = f"<div><p>{PASSAGE}</p><p>{PASSAGE[:200]}</p></div>"
    gap = "<nav>Menu</nav>" * 3
    assert extraction.main_text(teaser + gap + story) == f"{PASSAGE}\n\n{PASSAGE[:200].strip()}"
    # Stray lines at the edges of an article that holds the text are not part of it; its own last words are.
    page = f"<p>Page 1 of 1</p><article><p>{PASSAGE}</p>{gap}<p>The end.</p></article><p>All rights reserved</p>"
    assert extraction.main_text(page) == f"{PASSAGE}\n\nThe end."
    # Neither is what stands alone before its text begins.
    assert extraction.main_text(f"<main><p>3 minutes</p>{gap}<p>{PASSAGE}</p></main>") == PASSAGE


def test_copied_passages_go_from_the_later_document(documents):
    shared = prose("shared", 63)
    rows = [(31, f"Own start.\n{shared}\nOwn end."), (32, f"Other words {shared} Other end."), (33, prose(7, 90)),
            (34, f"{shared} {shared}"), *ODD]
    cut = alignment.cut_copied_lines(documents(*rows))
    assert cut.count() == len(rows)
    texts = {row.doc_id: row.text for row in cut.filter("doc_id > 30").collect()}
    assert texts[31] == rows[0][1] and texts[33] == rows[2][1]
    assert len(texts[32].split()) < 20 and "Other end." in texts[32]


def shared_runs(early, late, length):
    """By brute force: the words of ``late`` in runs of ``length`` words that ``early`` has too."""
    known = {tuple(early[i:i + length]) for i in range(len(early) - length + 1)}
    return {place for i in range(len(late) - length + 1) if tuple(late[i:i + length]) in known for place in range(i, i + length)}


def test_copied_words_equal_brute_force():
    rng = random.Random("copies")
    for _ in range(60):
        early = [rng.choice(WORDS) for _ in range(rng.randrange(300))]
        late = [rng.choice(WORDS) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):  # passages of any length, in any order, some with an edit
            at = rng.randrange(len(early) + 1)
            passage = early[at:at + rng.choice([10, 60, 90])]
            if passage and rng.random() < 0.3:
                passage[len(passage) // 2] = "edited"
            late += passage + [rng.choice(WORDS) for _ in range(rng.randrange(30))]
        codes = [alignment.word_codes(" ".join(words)) for words in (early, late)]
        found = {place for first, end in alignment.copied_words(*codes) for place in range(first, end)}
        # Everything that is cut was copied, and all long passages are cut.
        assert shared_runs(early, late, 50) <= found <= shared_runs(early, late, alignment.BLOCK_WORDS)


def test_pairs_aligned_together_do_not_mix():
    rng = random.Random("pairs")
    texts = [[rng.choice(WORDS) for _ in range(rng.choice([0, 3, 40, 300]))] for _ in range(80)]
    # The late text repeats its own early one, one of another pair, or nothing; passages may change their order.
    late = [text[60:130] + rng.choice(texts)[:70] + text[:rng.choice([0, 20, 50])] for text in texts]
    late[5], late[6] = texts[5], []
    codes = [[alignment.word_codes(" ".join(words)) for words in side] for side in (texts, late)]
    together = alignment.copied_in_pairs(*codes)
    assert together == [alignment.copied_words(one, other) for one, other in zip(*codes, strict=True)]
    for one, other, ranges in zip(texts, late, together, strict=True):
        found = {place for first, end in ranges for place in range(first, end)}
        assert shared_runs(one, other, 50) <= found <= shared_runs(one, other, alignment.BLOCK_WORDS)


def test_passages_inside_sentences_are_cut(documents):
    rng = random.Random("inside")
    words = [rng.choice(WORDS) for _ in range(400)]
    rows = [(1, " ".join(words))] + [(10 + i, f"Own {i} {' '.join(words[i * 9:i * 9 + 55])}\nend") for i in range(30)]
    cut = {row.doc_id: (row.text, row.n_cut_words) for row in alignment.cut_copied_lines(documents(*rows)).collect()}
    assert cut == {1: (rows[0][1], 0)} | {10 + i: (f"Own {i} end", 55) for i in range(30)}


def test_copies_of_odd_rows(documents):
    long = prose("long", 200_000)
    rows = [*ODD, (6, PASSAGE), (7, f"\t{PASSAGE}\r\n "), (8, long), (9, f"é {long}"), (9, f"é {long}"), (10, "ba " * 500), (11, "ba " * 70)]
    cut = alignment.cut_copied_lines(documents(*rows)).collect()
    assert len(cut) == len(rows)
    texts = {row.doc_id: row.text for row in cut if row.doc_id is not None}
    assert (texts[1], texts[2], texts[3], texts[6], texts[7], texts[8]) == (None, "", " \n ", PASSAGE, "\t", long)
    assert [row.text for row in cut if row.doc_id == 9] == ["é "] * 2
    assert [row.text for row in cut if row.doc_id is None and row.text] == []
    assert (texts[10], texts[11]) == ("ba " * 500, "")


@pytest.mark.parametrize("step", [alignment._seeds, alignment._word_codes])
def test_a_batch_of_texts_is_not_held_twice(step):
    texts = pa.array([prose("batch", 1_000)] * 4_000)
    tracemalloc.start()
    try:
        assert [len(found) for found in step(iter([texts]))] == [len(texts)]
        assert tracemalloc.get_traced_memory()[1] < texts.nbytes
    finally:
        tracemalloc.stop()


def test_simhash_equals_its_definition():
    text = "One two THREE four five"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("one two three", "two three four", "three four five")]
    assert simhash.fingerprint(text) == sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42)


@pytest.mark.parametrize("block", [4096, 5])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(150)}
    for value in list(values)[:40]:
        for _ in range(6):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    root = {value: value for value in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a in values for b in values if (a ^ b).bit_count() <= 3):
            break
    signed = spark.createDataFrame([(simhash._signed(value),) for value in values], "fingerprint bigint")
    found = {row.node % 2**64: row.root for row in simhash.components(simhash.near_links(signed)).collect()}
    groups, expected = {}, {}
    for value in values:
        groups.setdefault(found.get(value, simhash._signed(value)), set()).add(value)
        expected.setdefault(root[value], set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_chains_of_links_need_few_tables(spark, monkeypatch):
    tables = []
    monkeypatch.setattr("marketgrid.llm.components.stored", lambda df, name: tables.append(df.localCheckpoint()) or tables[-1])
    links = [(i + 1, i) for i in range(200) if i != 120] + [(500, 500), (-3, 700)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint").coalesce(1)).collect()
    assert sorted(map(tuple, found)) == [(-3, -3), *((i, 0 if i <= 120 else 121) for i in range(201)), (700, -3)]
    assert len(tables) == 1


def test_one_of_each_near_duplicate_stays(documents):
    rows = [(7, PASSAGE), (3, PASSAGE), (3, PASSAGE), (8, prose(8, 90)), *ODD]
    kept = simhash.keep_one_of_each(documents(*rows)).collect()
    assert sorted(row.doc_id for row in kept if row.doc_id) == [1, 3, 4, 5, 8]


def test_reordered_test_items_are_found(spark, documents):
    item = prose("item", 40)
    words = item.split()
    benchmark = spark.createDataFrame([(5, item), (6, item), (None, None), (7, "")], "item_id int, text string")
    rows = [(11, f"{prose(1, 50)} {item.upper()}"), (12, " ".join(words[20:] + ["and", "then"] + words[:20])),
            (13, prose(2, 200)), (14, " ".join(words[:12])), *ODD]
    judged = decontamination.judge_contamination(documents(*rows), benchmark)
    assert {row.doc_id: row.item_id for row in judged.filter("contaminated").collect()} == {11: 5, 12: 5}
    assert decontamination.without_leaks(documents(*rows), benchmark).count() == len(rows) - 2


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [0, 0, 0], [5, 2**63, 2**64 - 1], np.sort(rng.integers(0, 10**6, 3000))):
        coded = EliasFano.of(np.array(values, np.uint64))
        assert coded.all().tolist() == [int(value) for value in values]
        assert [coded[i] for i in range(len(values))] == [int(value) for value in values]
        for value in (0, 1, 5, 77_777, 2**64 - 1):
            assert coded.first_not_below(value) == sum(int(other) < value for other in values)


def test_words_of_a_large_text_are_encoded_once(monkeypatch):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoder = WordEncoder(tokenizer.to_str())
    letters = "abcdefghijklmnopqrstuvwxy"
    # Invented words, all different.
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in letters[:16]]
    text = " ".join([*words, "Été,", "it's", "42"])
    ids = encoder.encode(text)
    assert len(words) == 250_000 and ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(encoder, "_encode_new", lambda: pytest.fail("a known word was encoded again"))
    assert np.array_equal(encoder.encode(text), ids)


def test_token_store_round_trip(spark, documents):
    rows = [*ODD, (-9, "It's 3 o'clock, Σίσυφος! <|endoftext|> naïve"), (2**62, PASSAGE)]
    path = run_folder(spark, "token-test")
    token_store.write_tokens(documents(*rows), path, default_tokenizer())
    stored = token_store.read_tokens(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [(doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1]) for doc_id, text in rows]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in stored if row.doc_id is not None] == sorted(d for d, _ in rows if d is not None)
    assert [row.start for row in stored] == np.cumsum([0, *(row.n_tokens for row in stored[:-1])]).tolist()
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) for row in stored)
    wanted = [-9, 1, 4, 7, 2**62]
    fetched = token_store.fetch_tokens(spark, path, wanted).collect()
    assert sorted((row.doc_id, row.ids) for row in fetched) == sorted((doc_id, ids) for doc_id, ids in expected if doc_id in wanted)


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow")],
                                  "host string, path string, verdict string")
    urls = ["http://W.A.com/x/1?q", "http://b.a.com/x/", "http://ba.com/x/", "http://a.com", "https://a.org/x/", "a.com/x/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {row.page_id: (row.rule, row.verdict) for row in url_rules.judge_urls(pages, rules).collect()}
    assert found == {0: ("w.a.com/x/", "allow"), 1: ("a.com/x/", "block"), 2: ("com/", "allow"), 3: (None, "allow"),
                     4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_bucket_limits_pad_least():
    lengths, counts = np.array([8, 16, 24, 64, 72]), np.array([5, 1, 9, 2, 2])
    assert packing.bucket_limits(lengths, counts, 2) == [24, 72]
    assert packing.bucket_limits(lengths, counts, 9) == lengths.tolist()


def test_batches_hold_their_budget(spark):
    counted = spark.createDataFrame([(i, 1 + i % 700) for i in range(2000)] + [(None, None), (1, 90_000)],
                                    "doc_id bigint, n_tokens bigint")
    rows = packing.pack(counted, buckets=4, token_budget=4096).collect()
    assert len(rows) == 2002 and all(row.n_tokens <= row.padded_length for row in rows)
    batches = {}
    for row in rows:
        batches.setdefault((row.bucket, row.batch), []).append(row)
    assert all(len(batch) * batch[0].padded_length <= 4096 or len(batch) == 1 for batch in batches.values())


def test_buckets_are_padded_to_their_longest_document(spark):
    counted = spark.createDataFrame([(i, 1 + i % 701) for i in range(2000)] + [(None, None), (1, 90_001)],
                                    "doc_id bigint, n_tokens bigint")
    longest, padded = {}, {}
    for row in packing.pack(counted, buckets=4).collect():
        longest[row.bucket] = max(longest.get(row.bucket, 0), row.n_tokens)
        padded.setdefault(row.bucket, set()).add(row.padded_length)
    assert padded == {bucket: {length} for bucket, length in longest.items()}


def test_empty_tables(spark, documents):
    empty = documents((1, "a")).limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    path = run_folder(spark, "token-test")
    token_store.write_tokens(empty, path, default_tokenizer())
    for result in (compression.judge_compression(empty), repeats.cut_repeats(empty), alignment.cut_copied_lines(empty),
                   simhash.keep_one_of_each(empty), decontamination.judge_contamination(empty, benchmark),
                   token_store.read_tokens(spark, path), packing.pack(packing.token_counts(empty, default_tokenizer()))):
        assert result.count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "odd")
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = corpus_pipeline.stored(after, "pipeline-test")
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()
