"""Labelled web pages to train the main-text extractor on.

Pages are put together from the parts that sites are made of, in the ways that
sites commonly name and nest them; the words are invented. Each page comes with
its main text."""

from __future__ import annotations

import html
import random

# Names that sites give to the elements around each part.
NAMES = {
    "article": "article post entry content story body text main post-content entry-content articleBody article-body page-content",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs main-menu top-nav site-nav tabs toc",
    "header": "header masthead site-header top logo brand topbar page-header banner-top",
    "footer": "footer site-footer bottom copyright legal colophon page-footer imprint",
    "sidebar": "sidebar side aside widget related trending popular recommended more-stories rail secondary",
    "notice": "cookie cookie-notice consent gdpr notice banner alert popup modal overlay paywall",
    "advert": "ad ads advert advertisement sponsored promo sponsor adsbox dfp banner-ad",
    "form": "form newsletter subscribe signup login search contact-form",
    "comments": "comments comment comment-list replies discussion disqus responses reader-comments feedback",
    "share": "share social sharing share-buttons follow",
    "neutral": "wrap wrapper container inner row col box section block clearfix group grid left right center",
}
NAMES = {part: names.split() for part, names in NAMES.items()}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}


class PageMaker:
    """Pages from one stream of random choices."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.main: list[str] = []

    def words(self, least: int, most: int) -> str:
        pick = self.random
        syllables = "an de er in or ta le mi so un ver ka ché ño ßen ый 中 の".split()
        return " ".join("".join(pick.choices(syllables, k=pick.randint(2, 4))) for _ in range(pick.randint(least, most)))

    def sentences(self, least: int, most: int) -> str:
        said = [self.words(1, 18).capitalize() for _ in range(self.random.randint(least, most))]
        said = [s.replace(" ", ", ", 1) if self.random.random() < 0.4 else s for s in said]
        return " ".join(s + self.random.choice(".....!?") for s in said)

    def element(self, part: str, inner: str, tag: str | None = None, plain: float = 0.1) -> str:
        """A part in an element of its own, by tag, class or id, or seldom without a name."""
        pick = self.random
        tag = tag or (TAGS[part] if part in TAGS and pick.random() < 0.5 else pick.choice(["div", "div", "div", "section"]))
        if pick.random() < (0.5 if tag in TAGS.values() else plain):
            return f"<{tag}>{inner}</{tag}>"
        names = [pick.choice(NAMES[part])] + ([pick.choice(NAMES["neutral"])] if pick.random() < 0.3 else [])
        return f'<{tag} {pick.choice(["class", "class", "id"])}="{" ".join(names)}">{inner}</{tag}>'

    def links(self, least: int, most: int) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(self.random.randint(least, most))]
        style = self.random.random()
        if style < 0.6:
            return "<ul>" + "".join(f"<li>{a}</li>" for a in items) + "</ul>"
        return (" | " if style < 0.8 else "</div><div>").join(items).join(("<div>", "</div>"))

    def kept(self, text: str) -> str:
        """Text of the article, noted down as it will be read."""
        self.main.append(text)
        return html.escape(text, quote=False)

    def beside(self, part: str) -> str:
        """A part that does not belong to the article."""
        pick, prose = self.random, self.sentences
        if part == "menu":
            return self.element(part, self.links(3, 12))
        if part == "header":
            return self.element(part, f"<a href='/'>{self.words(1, 3)}</a>" + (f"<p>{self.words(2, 8)}</p>" if pick.random() < 0.5 else "")
                                + (self.beside("menu") if pick.random() < 0.5 else ""))
        if part == "footer":
            return self.element(part, pick.choice(["&copy; ", "© 2024 ", "", "<p>"]) + self.words(2, 9) + pick.choice([".", "", " &middot; " + prose(1, 1)])
                                + (self.links(2, 6) if pick.random() < 0.5 else ""))
        if part == "sidebar":
            teasers = "".join(f"<h3>{self.words(1, 6)}</h3><p>{prose(1, 2)}</p>" for _ in range(pick.randint(0, 4)))
            return self.element(part, f"<h2>{self.words(1, 3)}</h2>" + (self.links(2, 8) if pick.random() < 0.6 else "") + teasers, plain=0.03)
        if part == "comments":
            each = [f"<b>{self.words(1, 2)}</b> <span class=date>{pick.randint(1, 28)}.{pick.randint(1, 12)}.</span><p>{prose(1, 6)}</p>"
                    + ("<a href=#>" + self.words(1, 1) + "</a>" if pick.random() < 0.5 else "") for _ in range(pick.randint(1, 8))]
            tag = pick.choice(["li", "div", "article"])
            inner = "".join(f'<{tag} class="{pick.choice(["comment", "comment-body", "reply"])}">{c}</{tag}>' for c in each)
            return self.element(part, f"<h3>{self.words(1, 3)}</h3>{inner}", plain=0)
        if part == "form":
            return self.element(part, f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"
                                + (f"<p>{prose(1, 2)}</p>" if pick.random() < 0.5 else ""), plain=0)
        if part == "share":
            return self.element(part, self.links(2, 5), plain=0.03)
        return self.element(part, pick.choice(["", "<p>"]) + prose(1, 3) + (f"<button>{self.words(1, 2)}</button>" if part == "notice" else ""), plain=0)

    def article(self) -> str:
        pick = self.random
        out = [f"<h1>{self.kept(self.words(2, 14))}</h1>"] if pick.random() < 0.9 else []
        for _ in range(pick.choice([1, 2, 3, 5, 8, 13])):
            kind = pick.random()
            if kind < 0.72:
                text = self.kept(self.sentences(1, pick.choice([2, 7, 25])) if pick.random() < 0.85 else self.words(1, 4) + ".")
                out.append(pick.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>", "<br>{}<br>"]).format(text))
            elif kind < 0.8:
                out.append(f"<h2>{self.kept(self.words(1, 7))}</h2>")
            elif kind < 0.87:
                out.append("<ul>" + "".join(f"<li>{self.kept(self.words(1, 15))}</li>" for _ in range(pick.randint(1, 6))) + "</ul>")
            elif kind < 0.91:
                out.append(f"<blockquote>{self.kept(self.sentences(1, 3))}</blockquote>")
            elif kind < 0.94:
                out.append("<table>" + "".join(f"<tr><td>{self.kept(self.words(1, 3))}</td><td>{self.kept(str(pick.randint(1, 999)))}</td></tr>"
                                               for _ in range(pick.randint(1, 4))) + "</table>")
            else:
                out.append(self.beside(pick.choice(["advert", "share", "sidebar", "form"])))
        return "".join(out)

    def page(self) -> tuple[str, str]:
        pick, self.main = self.random, []
        some = lambda parts, share: "".join(self.beside(p) for p in parts if pick.random() < share)
        top = some(["notice", "header", "menu", "form", "advert"], 0.5)
        style = pick.random()
        inner = self.article()
        after = some(["share", "comments"], 0.35)
        if style < 0.45:
            middle = f"<article>{inner}{after}</article>" if pick.random() < 0.3 else f"<article>{inner}</article>{after}"
        elif style < 0.6:
            middle = f"<main>{inner}{after}</main>"
        else:
            middle = self.element("article", inner + (after if pick.random() < 0.4 else ""), "div", plain=0.25)
            middle += after if after not in middle else ""
        side = some(["sidebar", "advert"], 0.4)
        body = top + (side + middle if pick.random() < 0.4 else middle + side) + some(["form", "menu", "footer"], 0.6)
        if pick.random() < 0.4:
            body = self.element("neutral", body, "div")
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{body}</body></html>", " ".join(self.main)


def labelled_pages(count: int = 1_000, seed: int = 1) -> tuple[list[str], list[str]]:
    """Pages and their main texts."""
    maker = PageMaker(seed)
    pages = [maker.page() for _ in range(count)]
    return [p for p, _ in pages], [m for _, m in pages]
