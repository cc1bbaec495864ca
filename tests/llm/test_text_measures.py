"""Token fertility, toxicity, decontamination and page text on small made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from grantlens.llm import page_text, semantic_decontamination, token_fertility, toxicity_neighbours
from grantlens.llm.words import words_of

ODD = [None, "", " \n\t", "a", "é x é x é x é x", "one two three\none two three\n\nfour # $ five", "w " * 300, "A\x1cB c d"]


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def some_text(rng, n, start="w"):
    return " ".join(f"{start}{rng.randrange(3000)}" for _ in range(n))


def test_fertility_measures_match_plain_counts(spark):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + [" ".join(rng.choices("a b c d e %f".split(), k=60)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id int, text string, lang string, kept string")
    got = {r.doc_id: r for r in token_fertility.judged(docs, model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, lines = words_in(text), [x for x in (text or "").split("\n") if words_in(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        assert r.n_tokens == sum(len(pieces.encode(w)) for w in words)
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        toxic = int(i % 5 == 0)
        words = some_text(rng, 60).split()
        for place in rng.sample(range(60), 3 * toxic):
            words[place] = rng.choice(["nasty", "Horrid!", "vile"])
        rows.append((i, " ".join(words), toxic))
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 3], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_neighbours.scored(docs, labels).collect()}
    assert all(got[i].predicted == (toxic or 0) for i, _, toxic in rows)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got[0].evidence and all(i % 5 == 0 and i % 3 for i in got[0].evidence)
    none = toxicity_neighbours.scored(docs, labels.limit(0)).collect()
    assert len(none) == len(rows) and {r.predicted for r in none} == {0}


def test_block_index_matches_all_cosines():
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(500):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.integers(1, 4, len(terms)).astype(float)
        vectors.append((terms, weights / np.sqrt((weights**2).sum())))
    index = toxicity_neighbours.NeighbourIndex(np.arange(500), np.zeros(500), vectors, 40, 0.1)
    dense = np.zeros((500, 40))
    for row, (terms, weights) in zip(dense, vectors, strict=True):
        row[terms] = weights
    for i in range(0, 500, 7):
        cosines = (dense @ dense[i]).round(9)
        want = [j for j in np.lexsort((np.arange(500), -cosines)) if cosines[j] > 0][:15]
        assert index.ids[index.nearest(vectors[i])[0]].tolist() == want


def plain_words(text):
    """Counts of the words in lower case, without ASCII signs."""
    return Counter(re.sub(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]", " ", (text or "").lower()).split(" ")) - Counter({"": 10**9})


def test_neighbours_of_whole_texts_match_all_cosines(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    examples = docs.selectExpr("*", "int(doc_id % 3 = 0) AS toxic")
    terms, factors = toxicity_neighbours._vocabulary(examples, 1, 1)
    n_docs, with_term = toxicity_neighbours._document_counts(docs, terms)
    texts = docs.orderBy("doc_id").toArrow()["text"]
    counts = [plain_words(t) for t in texts.to_pylist()]
    assert (n_docs, len(terms), with_term.sum()) == (len(counts), len(set().union(*counts)), sum(map(len, counts)))
    weights = factors * np.log1p(n_docs / with_term)
    index, _ = toxicity_neighbours._index(examples, terms, weights)
    vectors = list(toxicity_neighbours._vectors(words_of(texts, plain=True), terms, weights))
    dense = np.zeros((len(vectors), len(terms)))
    for row, (term, weight) in zip(dense, vectors, strict=True):
        row[term] = weight
    cosines = dense @ dense.T
    for i, vector in enumerate(vectors):
        places, found = index.nearest(vector, but=i)
        others = np.delete(cosines[i], i)
        assert np.allclose(found, np.sort(others[others > 1e-9])[::-1][:15], atol=3e-9)
        assert np.allclose(cosines[i][index.ids[places]], found, atol=3e-9)


def test_leaks_verbatim_and_reworded(spark):
    rng = random.Random(4)
    items = [(i, f"{some_text(rng, 25, 'q')}. {some_text(rng, 10, 'a')}.") for i in range(20)] + [(97, None), (98, "")]
    docs = [(i, some_text(rng, 400)) for i in range(40)]
    for i in range(20):
        words = docs[i][1].split()
        item = items[i][1].upper().split()
        if i >= 10:  # every third word of the question changed, the answer kept
            item = [f"z{j}" if j % 3 == 0 and j < 25 else w for j, w in enumerate(item)]
        docs[i] = (i, " ".join(words[:150] + item + words[150:]))
    docs += [(100 + i, t) for i, t in enumerate(ODD)]
    found = semantic_decontamination.leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert semantic_decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), empty).collect() == []


def test_leaks_copied_to_a_third_of_all_documents(spark):
    rng = random.Random(5)
    items = [(i, some_text(rng, n, "q")) for i, n in enumerate((15, 18, 30, 41, 64, 150))]
    docs = []
    for i in range(600):
        parts = [some_text(rng, 100) for _ in items]
        docs.append((i, " ".join(f"{part} {text}" if i % 3 == 0 else part for part, (_, text) in zip(parts, items, strict=True))))
    found = semantic_decontamination.leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, j) for i in range(0, 600, 3) for j in range(6)}


def test_page_text(spark):
    article = "<h1>Title &amp; more</h1><p>First,\n one <b>bo</b>ld.<p>Second; part.<br>Next line.</p><ul><li>item</ul>"
    text = "Title & more First, one bold. Second; part. Next line. item"
    rest = "<nav><ul><li><a href='/'>Home</a></ul></nav>{}<footer>Imprint, contact, and more.</footer>"
    comments = "<div id='comments'><p>A reader, who wrote a long comment. It goes on, and on.</p></div>"
    pages = {
        f"<html><head><title>T</title><script>'</p>'</script></head><body>{rest}".format(f"<article>{article}</article>"): text,
        rest.format(f"<div class='content'>{article}</div>{comments}<form>Name: <input></form>"): text,
        f"<article>{article}<p>Cut of": f"{text} Cut of",
        "plain text &lt;b&gt;": "plain text <b>",
        "<p": "",
        "": "",
        None: "",
    }
    rows = [(i, "u", html) for i, html in enumerate(pages)]
    got = page_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.text, r.n_chars) for r in got} == {i: (t, len(t)) for i, t in enumerate(pages.values())}


def test_page_text_keeps_all_parts_of_an_article():
    short = "".join(f"<p>Part {i}, short.</p>" for i in range(2))
    long = "".join(f"<p>Part {i}, which is longer, and says more. It goes on.</p>" for i in range(8))
    lead = "<p>A lead, which tells what it is about. It is short.</p>"
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul>"
    for page in (
        f"<body>{menu}<article><h1>Title</h1><section>{short}</section><section>{long}</section></article></body>",
        f"<body>{menu}<div><h1>Title</h1><div>{lead}</div><div>{long}</div></div>{menu}</body>",
    ):
        inner = page.replace(menu, "")
        assert page_text.main_text(page) == " ".join(re.sub("<[^>]*>", " ", inner).split())


def test_page_text_in_elements_with_telling_names():
    text = "One, two, three. Four, five."
    for name in ("layout has-sidebar", "no-sidebar", "social-sciences", "search-result", "sidebar", "search"):
        assert page_text.main_text(f"<div class='{name}'><article><p>{text}</p></article></div>") == text
        assert page_text.main_text(f"<div class='{name}'><p>{text}</p></div>") == text
    assert page_text.main_text(f"<article><div class='social-sciences'><p>{text}</p></div></article>") == text
    for name in ("site-footer", "ad", "x comments", "cookie-banner", "sidebar-2"):
        assert page_text.main_text(f"<article><p>{text}</p><div class='{name}'><p>{text}</p></div></article>") == text


OTHER_NAMES = (
    "reader-comments comment-body comment-thread user-comments disqus_thread ad-slot ad-unit cookie-policy privacy-notice "
    "related-posts share-buttons readerComments"
).split()


@pytest.mark.parametrize("name", OTHER_NAMES)
def test_page_text_without_comments_adverts_and_notices(name):
    other = f'<div class="{name}"><p>Someone else says this, and that, at some length.</p></div>'
    text = "<p>The article says, in a long sentence, what it is about.</p><p>It goes on, and ends.</p>"
    expected = "The article says, in a long sentence, what it is about. It goes on, and ends."
    assert page_text.main_text(f"<article>{text}{other}</article>") == expected
    assert page_text.main_text(f"<body>{other}<article>{text}</article>{other}</body>") == expected
    assert page_text.main_text(f"<body><div>{text}{text}</div>{other}</body>") == f"{expected} {expected}"


@pytest.mark.parametrize("name", ["no-sidebar", "social-sciences", "has-comments", "without-ads", "notification-theory", "header-free"])
def test_page_text_in_elements_whose_names_say_little(name):
    assert page_text.main_text(f'<article><div class="{name}"><p>One, two.</p></div><p>Three, four.</p></article>') == "One, two. Three, four."


def test_toxicity_with_text_ids_and_without_own_labels(spark):
    """Made-up insults; the only example with its words can't vouch for itself."""
    rng = random.Random(7)
    rows = [(f"d{i}", some_text(rng, 30) + (" nasty vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] * 2, "doc_id string, text string")
    got = toxicity_neighbours.scored(docs, spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id string, toxic int")).collect()
    assert len(got) == 400 and {r.doc_id: r.predicted for r in got} == {i: x for i, _, x in rows}
    assert all(r.doc_id not in r.evidence for r in got)
    assert any(r.evidence for r in got)
