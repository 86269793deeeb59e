"""Generate training examples for the block labeller from an unlabelled crawl.

Many pages identify their article blocks with semantic markup, which provides weak labels. The network trains on those
pages and on synthetic layouts that omit some of that markup, so it also learns to use link density, text length and
neighbouring blocks.
"""

import random
from collections.abc import Sequence

from tallyweir.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    REGION_TAGS,
    REGION_KEYWORDS,
    MAX_PATH_DEPTH,
    Block,
    Path,
)

# A page as a list of (block, is_main_text) pairs.
Example = list[tuple[Block, bool]]

# Tag paths that contain body text, innermost tag first, and generic class names that carry no signal.
_TEXT_CONTAINER_TAGS = [["p"]] * 6 + [
    ["div"],
    ["h2"],
    ["h3"],
    ["pre"],
    ["li", "ul"],
    ["li", "ol"],
    ["p", "blockquote"],
]
_TEXT_CONTAINER_TAGS += [
    ["blockquote"],
    ["td", "tr", "table"],
    ["p", "section"],
    ["dd", "dl"],
    ["figcaption", "figure"],
]
_NEUTRAL_CLASS_NAMES = "block box col container grid inner item left page panel right row text wrap wrapper".split()


def labelled_by_markup(blocks: Sequence[Block]) -> Example:
    """Label non-boilerplate blocks in an article, or failing that in the main region, as main text.

    Return an empty list if the page has no such blocks.
    """
    for region in (ARTICLE, MAIN):
        labels = [
            region in block.path.marks and FURNITURE not in block.path.marks
            for block in blocks
        ]
        if any(labels):
            return list(zip(blocks, labels))
    return []


def synthesize_layout(
    article: Sequence[str], other_texts: Sequence[str], rng: random.Random
) -> Example:
    """Build a labelled page that surrounds ``article`` with random boilerplate drawn from ``other_texts``."""
    page = _nest_in_wrappers(Path(), rng.choice([0, 0, 1, 2]), rng)
    main = (
        _random_region_path(page, MAIN, rng, is_marked=True)
        if rng.random() < 0.4
        else page
    )
    content = (
        _random_region_path(main, ARTICLE, rng, is_marked=rng.random() < 0.6)
        if rng.random() < 0.8
        else main
    )

    def sample_boilerplate(
        parent: Path, max_regions: int, marked_prob: float
    ) -> Example:
        marked_flags = [
            rng.random() < marked_prob for _ in range(rng.randint(0, max_regions))
        ]
        return [
            (block, False)
            for marked in marked_flags
            for block in _random_boilerplate(parent, marked, other_texts, rng)
        ]

    body = []
    default_tags = rng.choice([["p"], ["p"], ["p", "div"], ["div"]])
    for i, text in enumerate(article):
        tags = rng.choice(_TEXT_CONTAINER_TAGS) if rng.random() < 0.3 else default_tags
        if i == 0 and rng.random() < 0.7:
            tags = (
                ["h1", "header"]
                if rng.random() < 0.2 and ARTICLE in content.marks
                else ["h1"]
            )
            text = text[:60]
        link_density = rng.choice(
            [0] * 8 + [0.1, 0.3, 1 if ARTICLE in content.marks else 0.2]
        )
        body.append((Block(text, _within(content, tags), link_density), True))
        if rng.random() < 0.15:
            body += sample_boilerplate(content, 2, marked_prob=1)
    # An explicitly marked article implies that everything outside it is boilerplate, so less of that needs markup.
    marked_prob = 0.5 if ARTICLE in content.marks else 0.7
    above = sample_boilerplate(page, 3, marked_prob) + sample_boilerplate(main, 1, 0.9)
    below = sample_boilerplate(main, 1, 0.9)
    return above + body + below + sample_boilerplate(page, 3, marked_prob)


def _random_boilerplate(
    parent: Path, is_marked: bool, texts: Sequence[str], rng: random.Random
) -> list[Block]:
    """Generate a link list, a short notice, or comment-like prose if markup distinguishes it from the article."""
    region = _nest_in_wrappers(
        _random_region_path(parent, FURNITURE, rng, is_marked),
        rng.choice([0, 0, 1]),
        rng,
    )
    kind = rng.choice(
        ["links", "notice", "prose"] if is_marked else ["links", "links", "notice"]
    )
    if kind == "prose":
        if rng.random() < 0.3:
            region = _random_region_path(
                region, rng.choice([ARTICLE, MAIN]), rng, is_marked=True
            )
        tag_paths = rng.choices(
            [*_TEXT_CONTAINER_TAGS, ["h1"], []], k=rng.choice([1, 1, 2, 3, 5, 12])
        )
        return [
            Block(rng.choice(texts), _within(region, tags), 0) for tags in tag_paths
        ]

    def sample_prefix(n_words: int) -> str:
        return " ".join(rng.choice(texts).split(" ", n_words)[:n_words])

    if kind == "notice":
        notice = sample_prefix(rng.randint(1, 8))
        return [
            Block(
                notice, _within(region, rng.choice([[], ["p"]])), rng.choice([0, 0.5])
            )
        ]
    path = _within(region, rng.choice([["li", "ul"], ["li", "ul"], ["div"], ["p"], []]))
    return [
        Block(sample_prefix(rng.randint(1, 6)), path, rng.uniform(0.8, 1))
        for _ in range(rng.randint(1, 6))
    ]


def _random_region_path(
    parent: Path, region: str, rng: random.Random, is_marked: bool
) -> Path:
    if not is_marked:
        return _nest_in_wrappers(parent, 1, rng)
    by_tag = {f"<{rng.choice(REGION_TAGS[region])}"}
    by_class = {
        rng.choice(["<div", "<div", "<section", "<p", "<ul"]),
        rng.choice(REGION_KEYWORDS[region]),
    }
    return _child_path(
        parent._replace(marks=parent.marks | {region}), rng.choice([by_tag, by_class])
    )


def _nest_in_wrappers(parent: Path, depth: int, rng: random.Random) -> Path:
    for _ in range(depth):
        # A random number simulates a site-specific class name, which may hash to any feature bucket.
        n_classes = rng.randint(0, 2)
        class_names = [
            rng.choice([rng.choice(_NEUTRAL_CLASS_NAMES), str(rng.random())])
            for _ in range(n_classes)
        ]
        parent = _child_path(parent, {"<div", *class_names})
    return parent


def _within(parent: Path, tags: Sequence[str]) -> Path:
    for tag in reversed(tags):
        parent = _child_path(parent, {f"<{tag}"})
    return parent


def _child_path(parent: Path, names: set[str]) -> Path:
    return parent._replace(
        names=(frozenset(names), *parent.names[: MAX_PATH_DEPTH - 1])
    )
