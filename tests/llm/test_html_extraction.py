import html
import random
import re

import pyarrow as pa
import pytest

from fleetlake.llm.html_extraction import extract_main_text, infer_class_nesting
from fleetlake.llm.html_outline import parse_outline
from fleetlake.llm.html_slots import Template, extract_article_text
from fleetlake.llm.reports import page_texts
from tests.llm.corpora import (
    read_exported_rows,
    make_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def run_extraction(spark, rows):
    pages_df = make_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    )


# All pages are synthetic, and several are intentionally malformed.
@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &lt;text&gt; 1 < 2", "plain <text> 1 < 2"),
        ("<p>un<b>bro</b>ken<br>line<p>next", "unbroken line next"),
        ("<p>caf&eacute;\n &amp;amp; &#x1F600;", "café &amp; 😀"),
        (
            '<script>x="</p><p>no"</script><P title="a>b">yes<!-- <p>no --></P><style>p{}',
            "yes",
        ),
        (
            "<nav>menu</nav><article><header><h1>Title</h1></header><p>Body</article>x",
            "Title Body",
        ),
        (
            "<header><h1>Site</h1></header><main><p>One<aside>tip</aside><ul><li>a<li>b",
            "One a b",
        ),
        (
            "<article><p>Body<div class=ad-slot>buy</div><form>Name</form><p hidden>no",
            "Body",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Body</div></form>",
            "Title Body",
        ),
        (
            "<div><p>Post</div><div id=comments><article><p>A much longer remark</article>",
            "Post",
        ),
        (
            "<div><h1>T</h1><p>So</p><div><p>The longer story.</div>",
            "T So The longer story.",
        ),
        (
            "<article><p>See <a href=x>this</a>.<div><p><a href=y>Next post</a></div>",
            "See this.",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
    ],
    ids=range(13),
)
def test_falls_back_to_markup_without_template(page, text):
    assert extract_article_text(parse_outline(page), Template()) == text


def test_classes_require_consistent_order_and_nesting():
    token_to_class = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 30, 7: 30, 8: 40, 9: 40}
    nesting = infer_class_nesting(
        [1, 4, 5, 99, 4, 5, 6, 2, 7, 8, 9, 9, 8, 3], token_to_class
    )
    assert nesting[10][1:] == (None, None) and nesting[10][0] is not None
    assert nesting[20][1:] == (10, 1)
    assert nesting[30] == nesting[40] == (None, None, None)


LAYOUTS = {
    "named": """<div id=top>{menu}</div><div class=cookie-bar>{notice}</div>
        <div id=wrap><div class="entry post-{n}"><h1>{title}</h1>{first}
        <div class=promo>{advert}</div>{rest}</div><div id=sidebar>{teasers}</div>
        <div class=comments>{remarks}</div></div>""",
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><h1>{title}</h1>
        <section>{first}</section><aside>{advert}</aside><section>{rest}</section>
        <footer>Filed under {n}</footer></article><section>{remarks}</section></main>""",
    "opaque": """<div class=a>{menu}</div><div class=b><p>{notice}</p></div>
        <div class=c><h1>{title}</h1>{first}<div class=k>{advert}</div>{rest}
        <div class=d>Print</div></div><div class=e>{remarks}</div><div class=f>{teasers}</div>""",
    "split": """<div class=a><h1>{title}</h1></div><div class=b>{first}</div>
        <div class=c>{advert}</div><div class=b>{rest}</div><div class=d>{remarks}</div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div>{teasers}</div><div>{remarks}</div><div><p>{notice}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{teasers}
        <tr><td>{advert}<td>{remarks}</table>""",
    "flat": "{menu}<h1>{title}</h1>{first}{rest}<hr><center>{notice}</center>",
}


def test_templates_extract_article_across_layouts(spark, as_if_large):
    rng, rows, expected = random.Random(9), [], []
    adverts = [generate_text(rng, 12) for _ in range(4)]
    for page_id, host in enumerate([*LAYOUTS] * 30 + ["opaque"] * 200):
        title = generate_text(rng, 6)
        paragraphs = [
            generate_text(rng, rng.randint(2, 60)) for _ in range(rng.randint(1, 5))
        ]
        paragraphs += ["A line that many articles end with."] * (page_id % 4 == 1)
        page = LAYOUTS[host].format(
            n=page_id,
            title=title,
            first=f"<p>{paragraphs[0]}</p>",
            rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
            lines="<br><br>".join(paragraphs),
            advert=rng.choice(adverts),
            notice="We use small files to remember you. " * 40,
            menu=f"<ul><li><a href=/>Home</a><li><a href=/{page_id}>{generate_text(rng, 2)}</a></ul>",
            teasers="".join(
                f"<p><a href=/>{generate_text(rng, 4)}</a> {generate_text(rng, 6)}"
                for _ in range(3)
            ),
            remarks="".join(
                f"<div class=q><div class=r>{generate_text(rng, 2)}</div><p>{generate_text(rng, 25)}</p></div>"
                for _ in range(rng.randrange(6))
            ),
        )
        rows.append((page_id, f"https://{host}.example.org/{page_id}", page))
        expected.append((page_id, text := " ".join([title, *paragraphs]), len(text)))
    mismatches = set(run_extraction(spark, rows)) ^ set(expected)
    assert not {rows[page_id][1].split("/")[2] for page_id, *_ in mismatches}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 100_000)
    duplicate_html = "<article><p>The only story.</p></article>"
    rows = [
        (1, "http://a.example/", None),
        (2, None, ""),
        (None, "?", "<p>x"),
        (2, None, long_text),
    ]
    expected = [(1, "", 0), (2, "", 0), (None, "x", 1), (2, long_text, len(long_text))]
    duplicate_rows = [(5, "http://copy.example/", duplicate_html)] * 8
    assert run_extraction(spark, rows + duplicate_rows) == sort_rows(
        expected + [(5, "The only story.", 15)] * 8
    )
    assert run_extraction(spark, []) == []


def test_export_matches_article_element_text(spark, large_export):
    expected = []
    for page_id, page in read_exported_rows(large_export, "pages", ("page_id", "html")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected.append(
            (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()))
        )
    assert collect_sorted_rows(
        page_texts(spark, large_export), "page_id", "text"
    ) == sort_rows(expected)
