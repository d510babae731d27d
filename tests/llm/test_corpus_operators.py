"""Corpus operators against brute force, round trips and odd rows.

All texts, names, numbers and credentials here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from slotlens.llm import (
    bpe, components, hamming_search, jaccard_join, language_id, main_text, packing, pii, quality, toxicity,
)
from slotlens.llm.common import tokenizer_file

DOC = "doc_id long, text string"
ODD = [(None, None), (1, ""), (1, ""), (2, "  \n "), (3, "a  b   c \n  d\t\n x"), (4, "x" * 30_000), (5, "it's  We'll ½ ² z ")]


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_quality_measures_equal_a_direct_count(spark):
    rng = random.Random(1)
    texts = [sentence(rng, 80, "ab") + ".\n" + sentence(rng, 9) + ".\n" + "one two # three.\n" * k for k in range(6)]
    rows = [*ODD, *((10 + k, t) for k, t in enumerate(texts)), (30, "again and again " * 40), (31, "w%d " * 9)]
    for row in quality.clean_lines(spark.createDataFrame(rows, DOC)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_removes_bad_lines_and_keeps_prose(spark):
    prose = "The river runs past the old mill and turns east, where the fields are wide and green in early summer."
    rows = [(1, "\n".join([prose] * 2 + [prose.upper()] + [f"{prose} {k} miles on, it ends." for k in "abc"])),
            (2, "Home | News | Sport | Contact\n" * 60), (3, f"Home | News | About\n{prose} {prose[::-1]}. {prose.title()}")]
    kept = {r.doc_id: r for r in quality.clean_lines(spark.createDataFrame(rows, DOC)).collect()}
    assert kept[3].clean_text.count("\n") == 0 and "Home" not in kept[3].clean_text
    assert not kept[2].kept


def test_jaccard_components_equal_brute_force(spark):
    rng = random.Random(2)
    docs, shared = [], sentence(rng, 60)
    for k in range(30):
        base = sentence(rng, rng.randint(3, 90)).split()
        for c in range(rng.choice((1, 1, 3, 9))):
            copy = list(base)
            for _ in range(rng.choice((0, 1, 2, 4))):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            docs.append((len(docs), " ".join(copy) + (" " + shared if k % 3 == 0 else "")))
    rows = docs + [(None, docs[0][1]), (900, None), (901, " "), (902, "Two Words"), (903, "two  words"), docs[5]]
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
        if doc is not None:
            sets[doc] = runs
    label = {doc: doc for doc in sets}
    for _ in range(len(sets)):
        new = {a: min(label[b] for b in sets if a == b or sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
               for a in sets}
        if new == label:
            break
        label = new
    found = jaccard_join.link_documents(spark, spark.createDataFrame(rows, DOC)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label[row.doc_id])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91)], "a long, b long")
    assert {r.component for r in components.connected_components(spark, links).collect()} == {0, 90}


def test_bpe_equals_the_library_and_round_trips(spark):
    import tiktoken

    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.encode(spark, spark.createDataFrame(ODD, DOC), ranks)
    got = sorted((bytes(r.ids), bytes(r.back)) for r in coded.withColumn("back", bpe.decode(spark, ranks, F.col("ids"))).collect())
    texts = [t or "" for _, t in ODD]
    assert got == sorted((np.array(coder.encode_ordinary(t), dtype="<u4").tobytes(), t.encode()) for t in texts)


def test_bpe_of_many_chunks(spark, monkeypatch):
    import tiktoken

    monkeypatch.setattr(bpe, "CHUNK_CHARS", 900)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    rng = random.Random(9)
    rows = [(k, sentence(rng, rng.randint(0, 60)) + " the end the end" * (k % 3)) for k in range(300)]
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: bytes(r.ids) for r in bpe.encode(spark, spark.createDataFrame(rows, DOC), ranks).collect()}
    assert found == {k: np.array(coder.encode_ordinary(t), dtype="<u4").tobytes() for k, t in rows}
    assert bpe.encode(spark, spark.createDataFrame([], DOC), ranks).count() == 0


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    rows = [r for r in ODD if r[0] not in (None, 1)] + [(10 + k, sentence(rng, rng.randint(1, 900))) for k in range(40)]
    rows += [(70, "Ünïcödé  and\n\n <|endoftext|> \U0001f600 don't  x  "), (71, None), (72, ""), (73, "naïve café 12345 ½\u00a0\x85 \t\t a")]
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    ids = {k: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for k, t in rows}
    pieces = packing.pack(spark, spark.createDataFrame(rows, DOC), path).toPandas()
    assert pieces.length.sum() == sum(map(len, ids.values()))
    for key, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        assert list(own.start) == list(own.length.cumsum() - own.length) and set(own.doc_tokens) == {len(ids[key])}
        assert list(own.ids_crc32) == [zlib.crc32(ids[key][s:s + n].tobytes()) for s, n in zip(own.start, own.length)]
    assert sorted(set(pieces.sequence_id)) == list(range(pieces.sequence_id.nunique()))
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert list(own.offset) == list(own.length.cumsum() - own.length) and own.length.sum() <= 1024


def test_histogram_packing_wastes_little():
    rng = random.Random(4)
    lengths = Counter(rng.randint(1, 1024) for _ in range(50_000))
    patterns = packing.shortest_pack_first(lengths)
    used = Counter()
    for pattern, n in patterns:
        assert sum(pattern) <= 1024
        used.update({length: n * times for length, times in Counter(pattern).items()})
    assert used == lengths
    assert sum(k * n for k, n in lengths.items()) > 0.98 * 1024 * sum(n for _, n in patterns)


def test_surrogates_are_consistent_and_distinct(spark):
    rows = [(1, "Mr. John Smith, bob@mail.example.org, +1 (988) 555-2485 and 42.144.35.254"),
            (2, "Call 988-555-2485 or write to BOB@mail.example.org; Mrs Smith knows."), (3, None), (4, ""), (5, "no data 12"),
            *((k, f"u{k}@a.example.org") for k in range(10, 200))]
    out = {r.doc_id: r.text for r in pii.replace_entities(spark, spark.createDataFrame(rows, DOC)).collect()}
    assert out[3] is None and out[4] == "" and out[5] == "no data 12"
    assert "bob" not in out[1].lower() + out[2].lower() and "Smith" not in out[1] + out[2]
    mail = re.compile(r"\S+@[a-z.]+[a-z]")
    assert mail.search(out[1])[0] == mail.search(out[2])[0]
    assert re.search(r"\((\d+)\) (\d+)-(\d+)", out[1]).groups() == re.search(r"(\d+)-(\d+)-(\d+)", out[2]).groups()
    assert len({out[k] for k in range(10, 200)}) == 190


def test_a_person_keeps_one_stand_in_with_any_title_or_none(spark):
    # Made-up persons.
    rows = [(1, "Dr. Mary Jones came. Then Mary Jones left; Mary Jonesson stayed."), (2, "Ask Mrs. Mary Jones, not Mary Jones."),
            (3, "Mary Jones"), (4, "Mr. Kim Jones and Mrs. Kim Jones met Prof. Kim Jones"), (5, "Dr. Robin")]
    rows += [(10 + k, f"{title} {name} Abel") for k, (title, name) in enumerate(
        (t, n) for t in ("Mr.", "Mrs.", "Dr.") for n in (*pii.GIVEN_NAMES["male"][:6], *pii.GIVEN_NAMES["female"][:6]))]
    out = {r.doc_id: r.text for r in pii.replace_entities(spark, spark.createDataFrame(rows, DOC)).collect()}
    mary = re.fullmatch(r"Ask Mrs\. (\S+ \w+), not \1\.", out[2])[1]
    assert out[1] == f"Dr. {mary} came. Then {mary} left; Mary Jonesson stayed." and out[3] == "Mary Jones"
    assert mary.split("-")[0].split()[0] in pii.GIVEN_NAMES["female"]
    assert len(set(re.findall(r"r?s?\. (\S+) ", out[4]))) >= 2
    stand_ins = {out[k].split()[1] for k in range(10, 10 + 36)}
    real = {text.split()[1] for key, text in rows if key >= 10}
    assert not stand_ins & real


def test_surrogates_never_run_out(spark):
    # Made-up secrets: masked ones, and more short ones than there are others of their length.
    rows = [(1, "password=**** and secret:----"), (2, "password=AKIA"), *((10 + k, f"password=**{k}*") for k in range(10))]
    out = {r.doc_id: r.text for r in pii.replace_entities(spark, spark.createDataFrame(rows, DOC)).collect()}
    assert out[1] == rows[0][1] and out[2] != rows[1][1]
    assert len({out[10 + k] for k in range(10)} - {text for _, text in rows}) == 10


def test_texts_stay_in_place_while_few_need_another_stand_in(spark):
    # Made-up persons, more than there are first names to give them.
    docs = spark.createDataFrame([(k, f"Mr. {name}a Abel") for k, name in enumerate(pii.GIVEN_NAMES["male"] * 2)], DOC)
    plan = pii.replace_entities(spark, docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stand_ins_grow_with_the_attempts(spark):
    units = [("surname", "smith"), ("surname", "иванов"), ("male", "john"), ("phone", "9885552485"), ("social", "123456789"),
             ("card", "4111111111111111"), ("iban", "DE89370400440532013000"), ("address", "42.144.35.254"),
             ("email", "bob@a.example.org"), ("secret", "hunter22")]
    df = spark.createDataFrame(units, "kind string, name string")
    size = [F.length(pii._surrogate("k", F.struct("kind", "name"), F.lit(n))).alias(f"n{n}") for n in (0, 9, 200)]
    assert all(r.n0 < r.n9 <= r.n200 for r in df.select(*size).collect())


def test_language_of_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(sentence(rng, 20, "aeioulmn"), "aa") for _ in range(30)] + [(sentence(rng, 20, "kztrxgou"), "bb") for _ in range(30)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    assert model.predict(sentence(rng, 9, "aeioulmn"))[0] == "aa" and model.predict(sentence(rng, 9, "kztrxgou"))[0] == "bb"
    assert model.predict(None) == model.predict("12, 3!") == model.predict("\U0001f600 \U0001f389!") == ("und", 0.0)
    empty = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("word")[0] == "und"


def test_a_sample_keeps_rare_languages_and_counts_copies_once(spark):
    rng = random.Random(8)
    rows = [(sentence(rng, 20, "aeioulmn"), "aa") for _ in range(900)] + [(sentence(rng, 20, "kztrxgou"), "bb") for _ in range(3)]
    rows += [("wyvern wyvern", "aa")] * 900
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), max_docs=20)
    assert model.languages == ["aa", "bb"] and model.predict(sentence(rng, 9, "kztrxgou"))[0] == "bb"
    assert np.allclose(np.exp(model.prior), [901 / 904, 3 / 904])


def test_lexicon_finds_misspellings_but_not_known_words():
    lexicon = toxicity.Lexicon(["dreadful", "scab", "villain"], ["grob"], frozenset({"villains"}))
    assert lexicon.match("dreadful") == lexicon.match("grobian") == toxicity.TERM_WEIGHT
    assert lexicon.match("dreadfull") == lexicon.match("vilain") == lexicon.match("vxllain") == toxicity.MISSPELLED_WEIGHT
    assert lexicon.match("villains") == lexicon.match("scabs") == lexicon.match("window") == 0.0
    scorer = toxicity.Scorer(lexicon)
    assert scorer.score("you are a villain and dreadful")[0] > 0.5 > scorer.score('she wrote "villain" once')[0]
    assert scorer.score("")[0] < 0.1


def test_copies_of_a_text_neither_hide_nor_make_terms(spark):
    rng = random.Random(7)
    toxic = [sentence(rng, 40) + " grobbling snarfwit" for _ in range(12)]
    clean = [sentence(rng, 40) for _ in range(60)]
    copied = toxic[0] + " " + " ".join(f"harmless{c}" for c in "abcdefgh")
    copies = [copied] * 300 + [f"{copied} {sentence(rng, 1, 'mnopqrst')}" for _ in range(300)]
    rows = [(k, text, int(k < 612)) for k, text in enumerate(copies + toxic + clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert lexicon.match("grobbling") and lexicon.match("snarfwit") and not lexicon.match("harmlessa")


def test_code_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=(150, 32)), np.ones((30, 32))])
    rows = [(int(k), [float(x) for x in v]) for k, v in enumerate(vectors)] + [(None, [1.0] * 32), (500, None)]
    codes = hamming_search.sign_codes(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 32)
    found = hamming_search.search(spark, codes, codes.filter("id % 50 = 0 and id < 180"), k=5, bits=32).toPandas()
    assert found.query_id.nunique() == 4
    signs = vectors > 0
    for query, own in found.groupby("query_id"):
        far = (signs != signs[query]).sum(axis=1)
        assert list(own.sort_values("rank").neighbour_id) == list(np.lexsort((np.arange(180), far))[:5])


def test_main_text(spark):
    page = ("<html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body><nav><ul><li>Menu</li></ul></nav>"
            "<div class='ad'>Buy</div><article><h1>A &amp; {0}</h1><p><b>One\n  two<br><p>Three {0}</p>"
            "<div class='comments'><p>Nice</p></div></article><aside>Side</aside><footer>&copy; F</footer>")
    rows = [(k, "http://h.example.org/a", page.format(k)) for k in range(8)] + [(90, None, None), (91, "x", "")]
    found = {r.page_id: r.text for r in main_text.extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "A & 3\nOne two\nThree 3" and found[90] == found[91] == ""
    plain = [(k, "http://p.example.org/", f"<body><div>Site name</div><div><p>Story {k}</p></div>") for k in range(8)]
    found = main_text.extract(spark, spark.createDataFrame(plain, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"Story {k}" for k in range(8)}


def test_template_text_inside_articles_is_no_main_text(spark):
    page = ("<body><article><h1>Story {0}</h1><div><p>Our summer offers are back</p><p>Order today</p></div>"
            "<div><p>It began {0} years ago.</p><p>The end.</p></div></article></body>")
    rows = [(k, "http://n.example.org/", page.format(k)) for k in range(8)]
    found = main_text.extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"Story {k}\nIt began {k} years ago.\nThe end." for k in range(8)}


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div>Site name</div><div><p>Story {0}</p><p>More of {0}</p></div></body>"
    rows = [(k, "http://c.example.org/", page.format(max(k, 10))) for k in range(17)]
    found = main_text.extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Story {max(k, 10)}\nMore of {max(k, 10)}" for k in range(17)}


def test_code_search_of_full_width_and_few_rows(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(400, 64))
    vectors[300:] = vectors[0] + rng.normal(size=(100, 64)) / 2
    df = spark.createDataFrame([(int(k), [float(x) for x in v]) for k, v in enumerate(vectors)], "id long, v array<double>")
    codes = hamming_search.sign_codes(df, "id", "v", 64)
    signs = vectors > 0
    for rows, k in ((400, 10), (7, 10)):
        found = hamming_search.search(spark, codes.filter(f"id < {rows}"), codes.filter("id in (0, 50, 350)"), k).toPandas()
        assert found.query_id.nunique() == 3
        for query, own in found.groupby("query_id"):
            far = (signs[:rows] != signs[query]).sum(axis=1)
            own = own.sort_values("rank")
            assert list(own.neighbour_id) == list(np.lexsort((np.arange(rows), far))[:k])
            assert list(own.distance) == sorted(far)[:k]
    assert hamming_search.search(spark, codes.limit(0), codes.limit(0)).count() == 0


def test_names_of_page_parts_are_read_whole():
    inside = "<article><p>One</p><section id='related-work'><p>Two</p></section><p class='ad'>Buy</p><p class='notice'>Closed</p><p>Three</p></article>"
    for name in ("has-sidebar", "no-sidebar", "comments-open", "menu-open", "home ad"):
        assert main_text.main_text(f"<body class='{name}'><div class='site-nav'>Menu</div>{inside}</body>") == "One\nTwo\nThree"
    assert main_text.main_text("<body><div class='share-buttons'>Share</div><div class='has-sidebar'>Text</div><p hidden>No</p>") == "Text"
    assert main_text.main_text("<main class='search'><p>Found</p></main><div id='cookie_banner'>Yes?</div>") == "Found"
