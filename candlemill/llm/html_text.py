"""Extract the main text of web pages using text-to-tag ratios.

The parser splits a page into lines, one per text block. Prose has many characters per tag, while
boilerplate has few. The ratios are smoothed with a Gaussian and split into low and high clusters,
and the elements containing high-density lines become the content regions (after Weninger, Hsu and
Han, "CETR: content extraction via tag ratios"). Link text and text marked up as boilerplate are
excluded from the character counts.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from candlemill.llm.frames import pack_passthrough, map_texts, unpack_passthrough, utf8

# HTML tags grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("p pre blockquote li dt dd".split())
CONTAINERS = frozenset("article main section div td center form".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BLOCKS = (PROSE | CONTAINERS | BOILERPLATE_TAGS) | frozenset(
    "address caption details dl fieldset figcaption figure hgroup hr legend ol summary table "
    "tbody tfoot th thead tr ul".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset("html head body".split())
# A start tag implicitly closes an open element of the same type, unless one of these is inside it.
IMPLIED_ENDS = {
    "a": (),
    "li": ("ul", "ol", "menu"),
    "dt": ("dl",),
    "dd": ("dl",),
    "tr": ("table",),
    "td": ("table",),
    "th": ("table",),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)

NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
WHITE_SPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(frozen=True)
class ExtractionConfig:
    """Content extraction settings. `sigma` is the Gaussian's standard deviation, in lines.

    A core article region needs at least `region_share` times the dense text of the top region.
    Sections associated with the core are kept regardless of size.
    """

    sigma: float = 1.0
    region_share: float = 0.3
    menu_link_share: float = 0.65


def extract_main_text(
    pages: DataFrame,
    config: ExtractionConfig = ExtractionConfig(),
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each page's content blocks as `text`, separated by blank lines, and its `n_chars`.

    Character references are decoded, and ASCII whitespace in a block collapses to one space. Null,
    empty and boilerplate-only pages produce empty text. Long or malformed pages are parsed in
    full, and ties between regions go to the first. Duplicate rows produce the same text, columns
    outside `keep` are ignored, and empty input returns no rows.
    """

    def extract_batch(batch: pa.Array) -> dict[str, list[str]]:
        sources = (source.decode(errors="replace") for source in batch.to_pylist())
        return {"text": [main_text(source, config) for source in sources]}

    df = pages.select(pack_passthrough(keep), utf8(html_col).alias("text"))
    df = map_texts(df, lambda: extract_batch, "text string")
    return unpack_passthrough(
        df.withColumn("n_chars", length("text").cast("long")), ["text", "n_chars"]
    )


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `stop` (exclusive)."""

    tag: str
    parent: "Element | None" = None
    first: int = 0
    stop: int = 0
    unseen: bool = False
    furniture_names: frozenset[str] = frozenset()
    region: "Element | None" = None
    titled: bool = False


@dataclass
class Line:
    text: str
    element: Element
    block: str
    in_main: bool
    n_tags: int
    n_links: int
    link_chars: int


class LineParser(HTMLParser):
    """Parses a page into lines, each with the number of tags since the previous line."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("body")]
        self._stack = self.elements.copy()
        self._depths: dict[str, list[int]] = {}
        self._blocks = ["body"]
        self._start_line()

    def _start_line(self) -> None:
        self._parts: list[str] = []
        self._n_tags = self._n_links = self._link_chars = 0

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open `tag`, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and not self._stack[-1].unseen:
            self._end_line()
        if tag in BLOCKS:
            self._imply_end("p", ())
        if tag in IMPLIED_ENDS:
            self._imply_end(tag, IMPLIED_ENDS[tag])
        self._n_tags += 1
        self._n_links += tag == "a"
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS and tag not in DOCUMENT_TAGS:
            self._open(tag, dict(attrs))

    def _imply_end(self, tag: str, scope_tags: Sequence[str]) -> None:
        """Close an open `tag`, unless one of `scope_tags` or `NON_TEXT_TAGS` is open inside it."""
        if depth := self._depth(tag):
            if self._stack[-1].unseen:
                scope_tags = (*scope_tags, *NON_TEXT_TAGS)
            if all(self._depth(scope_tag) < depth for scope_tag in scope_tags):
                self._close(tag)

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        markers = BOILERPLATE_TAGS & {tag}
        if attrs:
            attr_text = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            )
            markers |= BOILERPLATE_NAMES.intersection(
                map(str.lower, NAME_WORDS.findall(attr_text))
            )
        is_hidden = "hidden" in attrs or bool(
            INVISIBLE_STYLE.search(attrs.get("style") or "")
        )
        is_inline_boilerplate = bool(markers) and tag not in BLOCKS
        skip_text = (
            parent.unseen or tag in NON_TEXT_TAGS or is_hidden or is_inline_boilerplate
        )
        element = Element(
            tag, parent, len(self.lines), unseen=skip_text, furniture_names=markers
        )
        self._depths.setdefault(tag, []).append(len(self._stack))
        self._stack.append(element)
        self._blocks.append(tag if tag in BLOCKS else self._blocks[-1])
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in BLOCKS and not self._stack[-1].unseen:
            self._end_line()
        self._close(tag)

    def _close(self, tag: str) -> None:
        depth = self._depth(tag)
        while 0 < depth < len(self._stack):
            if self._stack[-1].tag in BLOCKS and not self._stack[-1].unseen:
                self._end_line()
            element = self._stack.pop()
            element.stop = len(self.lines)
            self._depths[element.tag].pop()
            self._blocks.pop()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            if self._depth("a"):
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def _end_line(self) -> None:
        text = WHITE_SPACE.sub(" ", "".join(self._parts)).strip(" ")
        self._parts = []
        if text.strip():
            context = (self._stack[-1], self._blocks[-1], self._depth("main") > 0)
            self.lines.append(
                Line(text, *context, self._n_tags, self._n_links, self._link_chars)
            )
            self._start_line()

    def close(self) -> None:
        super().close()
        while len(self._stack) > 1:
            self._close(self._stack[-1].tag)
        self._end_line()
        self._stack[0].stop = len(self.lines)


def main_text(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Extract the content blocks of a single page, separated by blank lines."""
    parser = LineParser()
    parser.feed(OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    lines = parser.lines
    _resolve_regions(parser.elements, lines)
    eligible = _eligible_line_mask(lines, config)
    if not eligible.any():
        return ""
    n_chars = eligible * np.array(
        [max(len(line.text) - line.link_chars, 1) for line in lines]
    )
    ratios = n_chars / np.array([max(line.n_tags, 1) for line in lines])
    density = gaussian_smooth(ratios, config.sigma)
    is_dense = eligible & high_cluster(density, eligible)
    dense_indices = np.flatnonzero(is_dense)

    core = _find_core_regions([lines[i] for i in dense_indices], config)
    spans = [
        (
            (el.first, el.stop)
            if el.parent
            else _find_uncontained_run(lines, dense_indices)
        )
        for el in core
    ]
    spans += _find_sections(
        parser.elements,
        lines,
        core,
        eligible,
        is_dense,
        n_chars < density[is_dense].min(),
    )
    selected = np.zeros(len(lines), np.bool_)
    for first, stop in spans:
        while first > 0 and not selected[first - 1] and _is_heading(lines[first - 1]):
            first -= 1
        selected[first:stop] = True
    return "\n\n".join(lines[i].text for i in np.flatnonzero(selected & eligible))


def _find_core_regions(
    dense_lines: list[Line], config: ExtractionConfig
) -> list[Element]:
    """Return large regions with a title, or else the top one with its large parent and siblings."""
    scores: Counter[Element] = Counter()
    for line in [
        line for line in dense_lines if line.block not in HEADINGS
    ] or dense_lines:
        scores[line.element.region] += len(line.text)
    best = max(scores, key=scores.get)
    candidates = [
        el
        for el, score in scores.items()
        if score >= config.region_share * scores[best]
    ]
    if titled_regions := [el for el in candidates if el.titled]:
        return titled_regions
    return [el for el in candidates if best.parent in (el, el.parent)]


def _find_sections(
    elements: list[Element],
    lines: list[Line],
    core: list[Element],
    eligible: np.ndarray,
    is_dense: np.ndarray,
    is_short: np.ndarray,
) -> list[tuple[int, int]]:
    """Return the line spans associated with an article's `core`, regardless of size or depth.

    A dense run is included if it is in `main`, in a `section`, under a heading or a sibling of the
    core. Other dense runs that share a container with the core are included unless they start with
    a bare label, such as a commenter's name. A sparse run is included if it is prose between the
    title and the last included dense run, or an additional section. An `article` with a title is
    treated as self-contained, so only other regions with a title are added.
    """
    is_self_contained = all(el.tag == "article" and el.titled for el in core)
    core_parents = {
        el.parent for el in core if el.parent is not elements[0] or not el.titled
    }
    roots, section_elements = {}, set()
    for element in elements[1:]:
        roots[element] = roots.get(element.parent, element)
        first_line = lines[element.first] if element.first < element.stop else None
        has_heading = (
            first_line
            and first_line.block in HEADINGS - {"h1"}
            and eligible[element.first]
        )
        if (
            has_heading
            or element.tag in ("main", "section")
            or element.parent in section_elements
        ):
            section_elements.add(element)
    core_roots = {roots[el] for el in core if el.parent}

    def get_region(index: int) -> Element:
        return lines[index].element.region

    def belongs_to_article(run: list[int]) -> bool:
        first, region = run[0], get_region(run[0])
        if is_self_contained:
            return region.titled
        has_heading = any(
            _is_heading(lines[i]) for i in (max(first - 1, 0), first) if eligible[i]
        )
        has_label = is_short[first] and lines[first].block in CONTAINERS
        is_sibling = region.parent is not None and region.parent in core_parents
        return (
            has_heading
            or is_sibling
            or region in section_elements
            or (roots.get(region) in core_roots and not has_label)
        )

    n_headings = np.cumsum([line.block in HEADINGS for line in lines]).tolist()
    eligible_indices = np.flatnonzero(eligible).tolist()
    selected_runs, sparse_runs = [], []
    for _, indices in groupby(
        eligible_indices, lambda i: (get_region(i), n_headings[i])
    ):
        run = list(indices)
        if not any(is_dense[i] and lines[i].block not in HEADINGS for i in run):
            sparse_runs.append(run)
        elif belongs_to_article(run):
            # Text outside a container has no end tag to separate it from trailing boilerplate.
            while not get_region(run[0]).parent and len(run) > 1 and is_short[run[-1]]:
                if lines[run[-1]].block not in CONTAINERS - {"td"}:
                    break
                run.pop()
            selected_runs.append(run)
    if selected_runs and not is_self_contained:
        title_indices = (
            i
            for i in eligible_indices
            if i <= selected_runs[0][0] and lines[i].block == "h1"
        )
        start = max(title_indices, default=selected_runs[0][0])
        end = selected_runs[-1][-1]
        regions = {get_region(run[0]) for run in selected_runs}
        containers = regions | {el.parent for el in regions}
        cum_scores = np.cumsum(
            [0, *(len(line.text) - 2 * line.link_chars for line in lines)]
        )
        for run in sparse_runs:
            first_line, region = lines[run[0]], get_region(run[0])
            prose_tags = PROSE & {lines[i].block for i in run}
            is_inner_prose = run[0] < end and prose_tags and belongs_to_article(run)
            is_section = (
                region.tag == "section" or first_line.in_main or _is_heading(first_line)
            )
            is_mostly_text = (
                prose_tags - HEADINGS
                and cum_scores[region.stop] > cum_scores[region.first]
            )
            is_extra_section = (
                is_section and is_mostly_text and region.parent in containers
            )
            if run[0] >= start and (is_inner_prose or is_extra_section):
                selected_runs.append(run)
    return [(run[0], run[-1] + 1) for run in selected_runs]


def _is_heading(line: Line) -> bool:
    return line.block in HEADINGS and not line.link_chars


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve `values` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, weights / weights.sum())[radius : radius + len(values)]


def high_cluster(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the high cluster from 2-means on the masked values, fixing the low centroid at 0."""
    while True:
        next_mask = mask & (values >= values[mask].mean() / 2)
        if next_mask.sum() == mask.sum():
            return next_mask
        mask = next_mask


def _resolve_regions(elements: list[Element], lines: list[Line]) -> None:
    """Propagate boilerplate markers to descendants and assign each element to its region.

    A region is the outermost article, or else the nearest container with multiple lines.
    """
    counts = [
        (0, 0, 0),
        *((len(line.text), line.block == "h1", line.in_main) for line in lines),
    ]
    prefix_sums = np.cumsum(counts, axis=0)
    elements[0].region = elements[0]
    main_descendants = set()
    for element in elements[1:]:
        parent = element.parent
        is_multiline = element.stop - element.first > 1
        if parent.tag == "main" or parent in main_descendants:
            main_descendants.add(element)
        if element.furniture_names and element.tag in CONTAINERS:
            n_chars, n_titles, n_main_lines = (
                prefix_sums[element.stop] - prefix_sums[element.first]
            )
            contains_main = n_main_lines and element not in main_descendants
            # A wrapper such as class="with-sidebar" contains the main content, so is not boilerplate.
            if contains_main or (
                n_titles and is_multiline and 2 * n_chars > prefix_sums[-1, 0]
            ):
                element.furniture_names = frozenset()
        element.furniture_names |= parent.furniture_names
        is_region = element.tag == "article" or (
            element.tag in CONTAINERS and is_multiline
        )
        element.region = (
            element if is_region and parent.region.tag != "article" else parent.region
        )
    for line in lines:
        line.element.region.titled |= line.block == "h1"


def _eligible_line_mask(lines: list[Line], config: ExtractionConfig) -> np.ndarray:
    """Return a boolean mask of the lines that could be content, based on their markup."""

    def is_eligible(line: Line) -> bool:
        markers = line.element.furniture_names
        if line.block in HEADINGS and line.element.region.tag == "article":
            markers = markers - {"header"}
        is_link_heavy = line.link_chars > config.menu_link_share * len(line.text)
        one_link_in_prose = line.n_links <= 1 and (
            line.block == "p" or line.block in HEADINGS
        )
        return not markers and (not is_link_heavy or one_link_in_prose)

    eligible = np.array([is_eligible(line) for line in lines], np.bool_)
    in_main = eligible & np.array([line.in_main for line in lines], np.bool_)
    eligible = in_main if in_main.any() else eligible
    in_article = eligible & np.array(
        [x.element.region.tag == "article" for x in lines], np.bool_
    )
    has_title = any(lines[i].block == "h1" for i in np.flatnonzero(in_article))
    return in_article if has_title else eligible


def _find_uncontained_run(
    lines: list[Line], dense_indices: np.ndarray
) -> tuple[int, int]:
    """Return the span of dense lines outside any container, extended to adjacent prose."""
    uncontained = [i for i in dense_indices if not lines[i].element.region.parent]
    first, stop = uncontained[0], uncontained[-1] + 1

    def is_uncontained_prose(line: Line) -> bool:
        return line.block in PROSE and not line.element.region.parent

    while first > 0 and is_uncontained_prose(lines[first - 1]):
        first -= 1
    while stop < len(lines) and is_uncontained_prose(lines[stop]):
        stop += 1
    return first, stop
