"""Generate synthetic annotated training pages by placing a page's own words in a random layout.

No manual labelling is needed. Layouts use semantic markup, descriptive class names or plain `div`s, and surround
an article with varying amounts of boilerplate. All sections use the same words, so a model can only learn from
structure.
"""

from html import escape
from random import Random

from blotter.llm.dom import ANNOTATION_ATTRIBUTE, HINT_TOKENS, Hint

_MAIN = f' {ANNOTATION_ATTRIBUTE}="main"'
_OTHER = f' {ANNOTATION_ATTRIBUTE}="other"'
_NEUTRAL_NAMES = "block box col container grid inner item layout module page panel row section wrap wrapper".split()
# Page wrapper classes that contain boilerplate keywords but do not mark boilerplate.
_MISLEADING_NAMES = "has-sidebar with-nav content-sidebar-wrap ads-enabled comments-open below-header".split()


def generate_annotated_page(words: list[str], seed: str) -> str:
    """Generate an HTML page from contiguous spans of `words`, with its main content annotated."""
    return _LayoutGenerator(words or ["text"], Random(seed)).page()


class _LayoutGenerator:
    def __init__(self, words: list[str], rng: Random):
        self.words, self.random = words, rng
        self.semantic_tags = rng.choice([0, 0, 0.7, 1, 1])
        self.telling_names = rng.choice([0, 0.7, 1, 1])
        self.paragraph_tag = rng.choice(["p"] * 7 + ["div"])
        self.sentences = rng.choice([0, 0.7, 1, 1, 1])

    def page(self) -> str:
        article = self.some(0.15, self.advert, self.menu) + self.article()
        main_column = self.maybe_wrapped(
            article + self.some(0.3, self.related, self.comments, self.advert), "main"
        )
        columns = [main_column, self.some(0.5, self.sidebar)]
        self.random.shuffle(columns)
        top = self.some(0.7, self.header, self.menu) + self.some(
            0.3, self.notice, self.advert
        )
        bottom = self.some(0.15, self.form, self.notice) + self.some(0.9, self.footer)
        return f"<html><body>{self.maybe_wrapped(top + self.maybe_wrapped(''.join(columns)) + bottom)}</body></html>"

    def article(self) -> str:
        title = (
            self.element(self.random.choice(["h1"] * 9 + ["h2"]), self.text(1, 14))
            if self.chance(0.9)
            else ""
        )
        if self.chance(0.2):
            title += self.part(
                "div", self.random.choice(["byline", "meta"]), self.text(2, 6), _OTHER
            )
        if self.chance(0.15):
            title = self.part("header", "entry-header", title)
        n_blocks = self.random.choice([1, 1, 2, 3, 5, 8, 12, 20, 50])
        is_plain = self.chance(0.4)
        body = self.paragraph() + "".join(
            self.paragraph() if is_plain else self.block() for _ in range(n_blocks - 1)
        )
        if self.chance(0.3):
            body = self.part(
                "div",
                self.random.choice(["entry-content", "article-body", "text"]),
                body,
            )
        tail = (
            ""
            if is_plain
            else self.some(0.2, self.related, self.comments, self.form, self.footer)
        )
        return self.part(
            "article",
            self.random.choice(HINT_TOKENS[Hint.CONTENT]),
            title + body + tail,
            _MAIN,
        )

    def block(self) -> str:
        builder_weights = {
            self.paragraph: 24,
            self.heading: 3,
            lambda: self.element(
                "section", self.heading() + self.several(self.paragraph, 1, 4)
            ): 1,
            lambda: self.element(
                "ul", self.several(lambda: self.element("li", self.prose(2, 25)), 2, 5)
            ): 1,
            lambda: self.element(
                "blockquote",
                self.paragraph() if self.chance(0.5) else self.prose(5, 50),
            ): 1,
            lambda: self.element("pre", self.text(4, 40)): 0.3,
            self.table: 0.3,
            self.advert: 1,
            self.related: 0.4,
        }
        return self.random.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def paragraph(self) -> str:
        return self.element(
            self.paragraph_tag,
            self.prose(*self.random.choice([(1, 8), (8, 40), (20, 80), (40, 250)])),
        )

    def heading(self) -> str:
        return self.element(self.random.choice(["h2", "h3"]), self.text(1, 8))

    def table(self) -> str:
        def build_row() -> str:
            return self.element(
                "tr", self.several(lambda: self.element("td", self.text(1, 6)), 2, 3)
            )

        return self.element("table", self.several(build_row, 2, 3))

    def header(self) -> str:
        tag = self.random.choice(["div", "h1", "p"])
        site_name = self.element(
            tag, self.link(1, 3) if self.chance(0.7) else self.text(1, 3)
        )
        tagline = self.some(0.4, lambda: self.element("p", self.prose(3, 15)))
        class_name = self.random.choice(HINT_TOKENS[Hint.HEADER])
        return self.part(
            "header", class_name, site_name + tagline + self.some(0.4, self.menu)
        )

    def menu(self) -> str:
        return self.part(
            "nav",
            self.random.choice(["nav", "menu", "breadcrumbs"]),
            self.links(1, 2),
            _OTHER,
        )

    def notice(self) -> str:
        content = self.loose(self.prose(8, 60)) + self.some(
            0.5, lambda: self.element("button", self.text(1, 2))
        )
        return self.part(
            "div",
            self.random.choice(["cookie", "notice", "consent", "alert"]),
            content,
            _OTHER,
        )

    def advert(self) -> str:
        """Generate an ad. It always has an ad class or a link, as nothing else distinguishes it from a paragraph."""
        class_name = self.random.choice(
            ["ad", "advert", "promo", "sponsored", "banner"]
        )
        if self.chance(0.3):
            return self.part("aside", class_name, self.link(3, 15), _OTHER)
        if self.chance(0.1):
            return self.element(
                "div",
                self.element("span", self.prose(1, 30), f' class="{class_name}"'),
                _OTHER,
            )
        return self.element(
            "div", self.loose(self.prose(1, 50)), f' class="{class_name}"{_OTHER}'
        )

    def related(self) -> str:
        class_name = self.random.choice(["related", "share", "tags", "popular"])
        return self.part(
            "aside", class_name, self.some(0.6, self.heading) + self.links(1, 9), _OTHER
        )

    def sidebar(self) -> str:
        def build_widget() -> str:
            title = (
                self.element("h3", self.link(2, 8))
                if self.chance(0.5)
                else self.some(0.7, self.heading)
            )
            tag = "article" if self.chance(0.2) else "div"
            return self.part(
                tag, "widget", title + self.element("p", self.prose(8, 70))
            )

        content = self.several(build_widget, 0, 3) + self.some(
            0.5, self.related, self.advert, self.form
        )
        return self.part("aside", "sidebar", content)

    def comments(self) -> str:
        tag, css_class = self.random.choice(["div", "div", "li", "article"]), self.name(
            "comment"
        )
        has_author = self.chance(0.8)
        has_reply_link = self.chance(0.4)

        def build_comment() -> str:
            author = (
                self.element(self.random.choice(["div", "b"]), self.text(1, 4))
                if has_author
                else ""
            )
            content = self.several(lambda: self.element("p", self.prose(3, 90)), 1, 2)
            return self.element(
                tag,
                author + content + (self.link(1, 1) if has_reply_link else ""),
                css_class,
            )

        thread = self.several(build_comment, 1, 7)
        content = self.some(0.7, self.heading) + (
            self.element("ol", thread) if tag == "li" else thread
        )
        css_class = self.random.choice(HINT_TOKENS[Hint.COMMENTS])
        return self.part(
            "section", css_class, content + self.some(0.3, self.form), _OTHER
        )

    def form(self) -> str:
        fields = self.several(
            lambda: self.loose(self.element("label", self.text(1, 4)) + "<input>"), 1, 3
        )
        intro = self.some(
            0.5, self.heading, lambda: self.element("p", self.prose(5, 30))
        )
        return self.element("form", intro + fields, self.name("newsletter") + _OTHER)

    def footer(self) -> str:
        content = self.several(lambda: self.loose(self.prose(3, 45)), 1, 2) + self.some(
            0.5, lambda: self.links(1, 3)
        )
        return self.part("footer", "footer", content, _OTHER)

    def links(self, min_words: int, max_words: int) -> str:
        if self.chance(0.3):
            return self.several(lambda: self.link(min_words, max_words) + " | ", 2, 7)
        return self.element(
            "ul",
            self.several(
                lambda: self.element("li", self.link(min_words, max_words)), 1, 6
            ),
        )

    def link(self, min_words: int, max_words: int) -> str:
        return self.element("a", self.text(min_words, max_words), ' href="/"')

    def prose(self, min_words: int, max_words: int) -> str:
        text = self.text(min_words, max_words)
        if min_words > 4 and self.chance(0.2):
            text += f" {self.link(1, 4)} {self.text(1, 9)}"
        if self.chance(0.15):
            text = self.element("b", text)
        return text.rstrip(".") + "." * self.chance(self.sentences)

    def text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        length = self.random.randint(min_words, max_words)
        return escape(
            " ".join(
                self.words[i % len(self.words)] for i in range(start, start + length)
            )
        )

    def part(
        self, semantic_tag: str, class_name: str, content: str, annotation: str = ""
    ) -> str:
        tag = semantic_tag if self.chance(self.semantic_tags) else "div"
        omit_class = tag not in ("div", "section") and self.chance(0.6)
        return self.element(
            tag, content, ("" if omit_class else self.name(class_name)) + annotation
        )

    def name(self, class_name: str) -> str:
        return f' class="{class_name if self.chance(self.telling_names) else self.random.choice(_NEUTRAL_NAMES)}"'

    def maybe_wrapped(self, content: str, semantic_tag: str = "div") -> str:
        while self.chance(0.35):
            class_names = (
                _MISLEADING_NAMES
                if self.chance(0.15)
                else [*_NEUTRAL_NAMES, "main", "content"]
            )
            content = self.part(semantic_tag, self.random.choice(class_names), content)
            semantic_tag = "div"
        return content

    def loose(self, content: str) -> str:
        return self.element("p", content) if self.chance(0.5) else content

    def some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    @staticmethod
    def element(tag: str, content: str, attributes: str = "") -> str:
        return f"<{tag}{attributes}>{content}</{tag}>"
