"""Main-text extraction, on pages made up for the tests."""

import numpy as np

from dealerlens.llm.main_text import _inputs, extract_main_text, read_blocks


def page(rng, n):
    lines = [" ".join(rng.choice(["Rain", "fell", "over", "the", "old", "town", "again"], int(rng.integers(6, 25))).tolist()) + "." for _ in range(n)]
    body = "".join(f"<p>{x}</p>" for x in lines)
    return (f"<html><head><title>t</title></head><body><nav><ul><li><a href='/a'>Home</a><li><a>News</a></ul></nav><script>var a='</p>'</script>"
            f"<div class=ad>Buy it</div><article>{body}</article><footer>&copy; us</footer></body></html>"), " ".join(lines)


def test_blocks():
    blocks = read_blocks("<p>a &amp; <b>b</b>c\n  d<br>e</p><!-- <p>x --><style>p{}</style>f")
    assert [b.text for b in blocks] == ["a & bc d", "e", "f"]


def test_labels_depend_on_the_whole_text_of_a_block():
    start, end = "It rained all day over the old town and the river " * 3, " and then it went on and on until the evening came"
    one, other = (_inputs(read_blocks(f"<p>{start}{middle}{end}</p>"))[0] for middle in ("subscribe", "mountains"))
    assert (one != other).any()


def test_labels_depend_on_the_place_of_every_word():
    words = [f"word{n}" for n in range(60)]
    swapped = [*words[:25], words[30], *words[26:30], words[25], *words[31:]]
    one, other = (_inputs(read_blocks(f"<p>{' '.join(w)}</p>"))[0] for w in (words, swapped))
    assert (one != other).any()


def test_articles_without_their_surroundings(spark):
    rng = np.random.default_rng(8)
    pages = [page(rng, int(rng.integers(1, 12))) for _ in range(60)]
    rows = [(i, "u", html, "x") for i, (html, _) in enumerate(pages)] + [(90, None, None, "x"), (91, "u", "", "x"), (91, "u", "", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[90] == texts[91] == ""
    assert sum(texts[i] == text for i, (_, text) in enumerate(pages)) >= 57
    assert all(r.n_chars == len(r.text) for r in found)
