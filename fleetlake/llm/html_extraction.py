"""Extract the main text of web pages by inferring each host's template.

Based on ExAlg (Arasu and Garcia-Molina, 2003): tokens with the same occurrence vector across a
host's pages come from the same part of its template and form an equivalence class. A class is
valid if its tokens are consistently ordered and fall within a single gap of the parent class.
The valid classes nest to form the template, and the remaining text fills its slots.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    format_string,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlake.llm.batches import flat_map, map_values
from fleetlake.llm.documents import (
    alias_passthrough_columns,
    restore_columns_with_results,
)
from fleetlake.llm.html_outline import START, TEXT, parse_outline
from fleetlake.llm.html_slots import Template, find_containers, extract_article_text
from fleetlake.llm.scratch import ScratchTables, save
from fleetlake.llm.skew import n_rows, salted_join

MIN_PAGES = 5
MIN_SHARE = 0.05
MIN_AGREEMENT = 0.9
BOILERPLATE_MIN_REPEATS = 3

_PAGE_COLUMNS = ("url", "html")
_PAGE_TOKENS_SCHEMA = (
    "tokens array<bigint>, distinct_tokens array<bigint>, times array<int>,"
    " element array<bigint>, container array<bigint>, chars array<int>"
)
_PLACEMENT_SCHEMA = (
    "class_id bigint, arrangement bigint, parent_id bigint, parent_gap int"
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the main ``text`` and its length ``n_chars`` to each ``(url, html, ...)`` row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded, and whitespace is collapsed to single spaces. Pass
    ``templates`` to reuse the output of ``infer_templates``; otherwise they are inferred here.

    Null or empty HTML yields empty text, and long HTML is not truncated. If the URL is null or
    has no host, or the host has no template, extraction uses only the page's own markup. Ids are
    ignored, and duplicate rows each get their text. Empty input returns an empty result. Result
    columns overwrite input columns of the same name.
    """
    if templates is None:
        templates = infer_templates(pages)
    summary = struct(
        flatten("classes.fixed_texts").alias("fixed"),
        flatten("classes.slots").alias("slots"),
    )
    host_templates = templates.select(
        "host", "n_rows", to_json(summary).alias("template")
    )
    pages_with_templates = salted_join(
        _with_host(pages), host_templates, ["host"], ["page"], "left"
    )
    text = map_values(_extract_page_text, "string", make_valid_utf8("html"), "template")
    extracted = pages_with_templates.withColumn("text", text)
    results = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return restore_columns_with_results(pages, extracted, _PAGE_COLUMNS, **results)


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return one row per ``host`` with a template: its page count ``n_rows`` and its ``classes``.

    Each class has a ``class_id``, the ``parent_id`` and ``parent_gap`` it nests in, its
    ``fixed_texts`` and its ``slots``. A slot records an element's average character count
    (``chars``) and a boilerplate flag (``stock``), set when the element's texts appear on at
    least ``BOILERPLATE_MIN_REPEATS`` pages on average.

    Pages are not sampled. A class must contain markup and occur on at least ``min_pages`` pages
    and ``min_share`` of its host's pages. This limits a template to ``1 / min_share`` times the
    token count of an average page.
    """
    with ScratchTables() as scratch:
        pages_with_host = _with_host(pages).select(
            "host", "page", make_valid_utf8("html").alias("html")
        )
        outlines = scratch.save(
            flat_map(pages_with_host, ["html"], _tokenize_page, _PAGE_TOKENS_SCHEMA)
        )
        hosts = (
            outlines.groupBy("host").agg(n_rows()).filter(col("n_rows") >= min_pages)
        )
        hosts = scratch.save(hosts)
        classes = scratch.save(
            _find_equivalence_classes(outlines, hosts, min_pages, min_share)
        )
        valid_classes = classes.join(
            _find_consistent_placements(outlines, classes, hosts, scratch), "class_id"
        )
        class_struct = struct(
            "class_id", "parent_id", "parent_gap", "fixed_texts", "slots"
        )
        templates = valid_classes.groupBy("host").agg(
            collect_list(class_struct).alias("classes")
        )
        return save(templates.join(hosts, "host"))


def _with_host(pages: DataFrame) -> DataFrame:
    """Add a ``page`` hash and the URL's ``host``, which falls back to the page hash if missing."""
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
    host = nullif(lower(regexp_extract("url", host_pattern, 1)), lit(""))
    keyed_pages = alias_passthrough_columns(pages, _PAGE_COLUMNS).withColumn(
        "page", xxhash64("url", "html")
    )
    return keyed_pages.withColumn("host", coalesce(host, format_string("#%d", "page")))


def _tokenize_page(html: str | None) -> Iterator[tuple]:
    """Yield a page's token sequence, with the count and text statistics of each distinct token."""
    outline = parse_outline(html or "")
    containers = find_containers(outline)
    token_counts = Counter(outline.tokens)
    text_stats = dict.fromkeys(token_counts, (0, 0, 0))
    for block in outline.blocks:
        if not block.element.furniture:
            chars = block.plain_chars * token_counts[block.token]
            text_stats[block.token] = (
                block.element.token,
                containers[block.element].token,
                chars,
            )
    columns = (
        outline.tokens,
        token_counts,
        token_counts.values(),
        *zip(*text_stats.values(), strict=True),
    )
    yield tuple([list(column)] for column in columns)


def _find_equivalence_classes(
    outlines: DataFrame, hosts: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return ``(host, class_id, tokens, fixed_texts, slots)`` for the large, frequent classes.

    An occurrence vector has one entry per page of the host, so it is reduced to a sum of hashes.
    """
    entries = arrays_zip(
        col("distinct_tokens").alias("token"), "times", "element", "container", "chars"
    )
    occurrences = outlines.select("host", "page", inline(entries))
    token_stats = occurrences.groupBy("host", "token").agg(
        F.sum(xxhash64("page", "times").cast("decimal(20,0)")).alias("vector"),
        count("*").alias("support"),
        F.sum("times").alias("times"),
        F.sum("chars").alias("chars"),
        F.max("element").alias("element"),
        F.max("container").alias("container"),
    )
    thresholds = hosts.withColumn("needed", col("n_rows") * min_share)
    frequent_tokens = salted_join(
        token_stats.filter(col("support") >= min_pages), thresholds, ["host"], ["token"]
    ).filter(col("support") >= col("needed"))

    token = col("token")
    kind = col("token").bitwiseAND(3)
    slot = struct(token, (zeroifnull("held") / col("times")).alias("chars"), "stock")
    return (
        frequent_tokens.join(
            _compute_content_stats(token_stats), ["host", "token"], "left"
        )
        .groupBy("host", xxhash64("host", "vector").alias("class_id"))
        .agg(
            collect_list(token).alias("tokens"),
            collect_list(when(kind == TEXT, token)).alias("fixed_texts"),
            collect_list(when(kind == START, slot)).alias("slots"),
        )
        .filter(size("slots") > 0)
    )


def _compute_content_stats(token_stats: DataFrame) -> DataFrame:
    """Compute each element's character count (``held``) and boilerplate flag (``stock``).

    ``held`` covers the texts it is the container for, while ``stock`` covers its own texts. A text
    counts once however many pages repeat it, so boilerplate adds little to a container's total.
    """
    is_container = col("part") == 0
    is_element = col("part") == 1
    return (
        token_stats.filter(col("chars") > 0)
        .drop("token")
        .select("*", posexplode(array("container", "element")).alias("part", "token"))
        .groupBy("host", "token")
        .agg(
            F.sum(when(is_container, floor(col("chars") / col("support")))).alias(
                "held"
            ),
            (avg(when(is_element, col("support"))) >= BOILERPLATE_MIN_REPEATS).alias(
                "stock"
            ),
        )
    )


def _find_consistent_placements(
    outlines: DataFrame, classes: DataFrame, hosts: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return ``(class_id, parent_id, parent_gap)`` where nearly all pages agree on placement."""
    classes_json = to_json(collect_list(struct("class_id", "tokens"))).alias("classes")
    host_classes = scratch.save(
        classes.groupBy("host").agg(classes_json).join(hosts, "host")
    )

    def infer_placements(tokens: list[int], payload: str) -> Iterator[tuple]:
        class_by_token = {
            token: entry["class_id"]
            for entry in json.loads(payload)
            for token in entry["tokens"]
        }
        if page_placements := infer_class_nesting(tokens, class_by_token):
            yield list(page_placements), *zip(*page_placements.values(), strict=True)

    sequences = salted_join(outlines, host_classes, ["host"], ["page"])
    placements = flat_map(
        sequences.select("host", "tokens", "classes"),
        ["tokens", "classes"],
        infer_placements,
        _PLACEMENT_SCHEMA,
    )
    vote = struct("n_rows", "arrangement", "parent_id", "parent_gap")
    return (
        placements.groupBy("class_id", "arrangement", "parent_id", "parent_gap")
        .agg(n_rows())
        .groupBy("class_id")
        .agg(F.max(vote).alias("usual"), F.sum("n_rows").alias("n_pages"))
        .filter(col("usual.arrangement").isNotNull())
        .filter(col("usual.n_rows") >= MIN_AGREEMENT * col("n_pages"))
        .select("class_id", "usual.parent_id", "usual.parent_gap")
    )


def infer_class_nesting(
    tokens: list[int], class_by_token: Mapping[int, int]
) -> dict[int, tuple]:
    """Map each class on a page to ``(token order hash, parent class, gap in the parent)``.

    All three are ``None`` if the class is inconsistently ordered or spans a token of its parent.
    """
    sequence = [
        (class_by_token[token], token) for token in tokens if token in class_by_token
    ]
    tokens_by_class = defaultdict(list)
    for class_id, token in sequence:
        tokens_by_class[class_id].append(token)
    orders = {
        class_id: list(dict.fromkeys(class_tokens))
        for class_id, class_tokens in tokens_by_class.items()
    }
    invalid_classes = {
        class_id
        for class_id, class_tokens in tokens_by_class.items()
        if class_tokens
        != orders[class_id] * (len(class_tokens) // len(orders[class_id]))
    }

    placements: dict[int, tuple] = {}
    open_classes: dict[int, int] = {}
    for class_id, _ in sequence:
        if class_id in invalid_classes:
            continue
        if class_id not in open_classes:
            parent = next(reversed(open_classes.items()), (None, None))
            placements.setdefault(class_id, (hash(tuple(orders[class_id])), *parent))
            open_classes[class_id] = 0
        while next(reversed(open_classes)) != class_id:
            invalid_classes.add(open_classes.popitem()[0])
        open_classes[class_id] += 1
        if open_classes[class_id] == len(orders[class_id]):
            open_classes.popitem()
    return placements | dict.fromkeys(invalid_classes, (None, None, None))


def _extract_page_text(html: str | None, summary: str | None) -> str:
    template = Template()
    if summary:
        fixed_tokens, slots = json.loads(summary).values()
        boilerplate_tokens = {slot["token"] for slot in slots if slot.get("stock")}
        template = Template(
            set(fixed_tokens),
            {slot["token"]: slot["chars"] for slot in slots},
            boilerplate_tokens,
        )
    return extract_article_text(parse_outline(html or ""), template)
