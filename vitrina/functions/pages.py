"""Per-page field extraction: one captured page in, plain Python records out.

These functions are the only per-row Python in the crawl. Spark calls them
from Arrow-batched tasks (``vitrina.operators.extract``); cleaning, joining,
deduplication and ordering of their output happen in Spark.

Text fields are returned raw (not stripped) where Spark strips them with
``vitrina.functions.text.strip_text``. Label keys and values are stripped here
because their deduplication is per page.
"""

from __future__ import annotations

from ..profile import SiteProfile
from .markup import Element, Text, node_string
from .outline import Part, read_page
from .text import WHITESPACE
from .urls import resolve


def _text_or_none(el: Element | Part | None) -> str | None:
    return el.text() if el is not None else None


def card_records(body: str, profile: SiteProfile, with_html: bool = True) -> list[dict]:
    """Every card of an index page, in document order, with raw fields.

    href: the first ``a`` carrying an href (None without one); url: href
    resolved (None when missing or malformed); image fields come from the
    first ``img`` only. ``with_html`` adds each card's markup."""
    root = read_page(body)
    records = []
    for pos, card in enumerate(root.find_all("div", class_=profile.card_class)):
        link = card.find("a", href=True)
        href = link.get("href") if link is not None else None
        url = resolve(profile.base_url, href)
        img = card.find("img")
        src = img.get("src") if img is not None else None
        image_url = resolve(profile.base_url, src) if src else ""
        records.append({
            "card_pos": pos,
            "href": href,
            "url": url,
            "href_malformed": href is not None and url is None,
            "title_raw": _text_or_none(card.find("b")),
            "category_raw": _text_or_none(card.find("small", class_=profile.category_class)),
            "price_raw": _text_or_none(card.find("span", class_=profile.price_class)),
            "image_url": image_url,
            "image_malformed": image_url is None,
        })
        if with_html:
            records[-1]["card_html"] = card.markup()
    return records


def card_links(body: str, profile: SiteProfile) -> list[dict]:
    """Where the ordinary and the promoted cards of an index page link to, in
    document order; ``followed`` says whether the crawl follows the link."""
    root = read_page(body)
    wanted = set(profile.promoted_classes)
    promoted = [card for card in root.find_all("div") if wanted <= set((card.get("class") or "").split())]
    found = []
    for kind, cards in ((False, root.find_all("div", class_=profile.card_class)), (True, promoted)):
        for card in cards:
            link = card.find("a", href=True)
            url = resolve(profile.base_url, link.get("href")) if link is not None else None
            if url is not None:
                img = card.find("img")
                src = img.get("src") if img is not None else None
                found.append({"promoted": kind, "url": url, "followed": not src or resolve(profile.base_url, src) is not None})
    return found


def label_pairs(article: Element | Part) -> list[dict]:
    """Label/value pairs of the bold-labelled paragraphs of an article.

    A paragraph with visible text and a ``b`` descendant gives a pair: the key
    is the first ``b``'s stripped text; the value joins the paragraph's direct
    children (text decoded, elements as markup) except those whose string
    equals that ``b``'s markup, then is stripped. A repeated key keeps its
    first position and takes its last value."""
    pairs: dict[str, str] = {}
    for p in article.find_framed("p", "b"):
        if type(p) is list:
            before, key, after = p
            key = key.strip(WHITESPACE)
            value = (before + after).strip(WHITESPACE)
            if key or value:
                pairs[key] = value
            continue
        bold = p.find("b")
        key = bold.text()
        if not key.strip() and not p.has_visible_text():
            continue
        parts = [node_string(child) for child in p.children if child != bold]
        if any(part.startswith("<") for part in parts):
            bold_markup = bold.markup()
            parts = [part for part in parts if part != bold_markup]
        pairs[key.strip(WHITESPACE)] = "".join(parts).strip(WHITESPACE)
    return [{"key": k, "value": v} for k, v in pairs.items()]


def detail_record(body: str, profile: SiteProfile) -> dict:
    """Fields of one listing page.

    Header fields are searched in the whole page; labels, description,
    contact and date inside the first ``article``; gallery and phone token are
    read only when the page has an article. ``contact_error`` marks an element
    right after the contact icon, ``gallery_error`` a gallery link that cannot
    be resolved: either makes the page yield no listing."""
    root = read_page(body)
    rec: dict = {
        "listing_code_raw": _text_or_none(root.find("span", class_=profile.code_class)),
        "full_title_raw": _text_or_none(root.find("h1")),
        "has_article": False,
        "attributes": None,
        "description_raw": None,
        "contact_raw": None,
        "contact_error": False,
        "date_raw": None,
        "images": None,
        "gallery_hrefs": None,
        "gallery_error": False,
        "token": None,
    }
    article = root.find("article")
    if article is None:
        return rec
    rec["has_article"] = True
    rec["attributes"] = label_pairs(article)
    rec["description_raw"] = _text_or_none(article.find("p", class_=profile.description_class))
    contact = article.find("div", class_=profile.contact_class)
    icon = contact.find("span", class_=profile.contact_icon_class) if contact is not None else None
    if icon is not None:
        following = icon.next_sibling()
        if isinstance(following, Text):
            rec["contact_raw"] = following.data
        elif following is not None:
            rec["contact_error"] = True
    rec["date_raw"] = _text_or_none(article.find("span", class_=profile.date_class))
    images = []
    hrefs = []
    gallery = root.find("div", id=profile.gallery_id)
    if gallery is not None:
        for link in gallery.find_all("a", rel=profile.gallery_rel):
            href = link.get("href")
            if href:
                hrefs.append(href)
                resolved = resolve(profile.base_url, href)
                if resolved is None:
                    rec["gallery_error"] = True
                else:
                    images.append(resolved)
    rec["images"] = images
    rec["gallery_hrefs"] = hrefs
    token = root.find("div", id=profile.token_id)
    if token is not None:
        rec["token"] = {
            "id": token.get("data-id"),
            "t": token.get("data-t"),
            "h": token.get("data-h"),
            "rf": token.get("data-rf"),
        }
    return rec


def page_links(html: str, page_url: str | None) -> list[dict]:
    """Every ``a`` with an href, in document order, resolved against the
    page's own URL."""
    root = read_page(html)
    return [
        {"link_pos": pos, "href": a.get("href"), "resolved": resolve(page_url, a.get("href"))}
        for pos, a in enumerate(root.find_all("a", href=True))
    ]


def page_header(html: str) -> dict:
    root = read_page(html)
    return {"full_title_raw": _text_or_none(root.find("h1")), "has_article": root.find("article") is not None}


def page_labels(html: str) -> list[dict]:
    root = read_page(html)
    article = root.find("article")
    return label_pairs(article) if article is not None else []
