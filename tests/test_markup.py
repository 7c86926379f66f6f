"""The page reader on hand-written markup: class matching, text, labels,
contact block, links."""

from random import Random
from urllib.parse import urljoin

import pytest

from vitrina.functions import pages
from vitrina.functions.markup import MarkupError, _PageReader, parse
from vitrina.functions.outline import Part, read_page
from vitrina.functions.pages import card_records, detail_record, label_pairs, page_links
from vitrina.functions.urls import resolve
from vitrina.profile import DEFAULT_PROFILE as P

BASE = "https://listings.example"


def labels(html: str) -> list[tuple[str, str]]:
    article = parse("<article>" + html + "</article>").find("article")
    return [(p["key"], p["value"]) for p in label_pairs(article)]


def test_card_class_must_be_exactly_nobj_prod():
    body = ('<div class="prod nobj"><a href="/a-1.html"></a></div>'
            '<div class="nobj prod vip"><a href="/a-2.html"></a></div>'
            '<div class=" nobj\tprod "><a href="/a-3.html"></a></div>')
    cards = card_records(body, P)
    assert [c["url"] for c in cards] == [BASE + "/a-3.html"]
    assert cards[0]["card_pos"] == 0


def test_card_with_only_a_link_has_empty_texts():
    (card,) = card_records('<div class="nobj prod"><a href="/a-1.html">x</a></div>', P)
    assert (card["title_raw"], card["category_raw"], card["price_raw"]) == (None, None, None)
    assert card["image_url"] == ""


def test_first_img_without_src_gives_empty_image():
    (card,) = card_records('<div class="nobj prod"><a href="/a-1.html"><img><img src="/x.jpg"></a></div>', P)
    assert card["image_url"] == ""


def test_first_a_with_href_is_the_link():
    (card,) = card_records('<div class="nobj prod"><a>no</a><a href="">e</a><a href="/z">z</a></div>', P)
    assert card["href"] == "" and card["url"] == BASE


def test_malformed_hosts():
    (bad_link, bad_img) = card_records(
        '<div class="nobj prod"><a href="//[x">x</a></div>'
        '<div class="nobj prod"><a href="/a-1.html"><img src="//[y"></a></div>', P)
    assert bad_link["href_malformed"] and bad_link["url"] is None
    assert bad_img["image_malformed"] and bad_img["image_url"] is None


def test_text_skips_comments_and_scripts_and_decodes_entities():
    root = parse("<b>a<!-- c --><script>s</script>&amp;<style>y</style>&#233;&nbsp;</b>")
    assert root.find("b").text() == "a&é\xa0"


def test_whitespace_only_text_shrinks():
    root = parse("<p><b>K</b>   <i>v</i>\n\n<i>w</i></p>")
    p = root.find("p")
    assert [c.data for c in p.children if not hasattr(c, "name")] == [" ", "\n"]


def test_unclosed_tags_stay_open_until_an_ancestor_closes():
    root = parse("<div><p><b>K v<p>inner</div><p>after</p>")
    div = root.find("div")
    assert div.find("b").text() == "K vinner"
    assert root.find_all("p")[-1].text() == "after"


def test_label_value_is_the_rest_of_the_paragraph():
    assert labels("<p><b>Sahə:</b> 55 m²</p>") == [("Sahə:", "55 m²")]
    assert labels("<p><b>K</b> <i>v</i></p>") == [("K", "<i>v</i>")]
    assert labels("<p>x <b>K</b>y &amp; z</p>") == [("K", "x y & z")]
    assert labels("<p><span><b>K</b></span> v</p>") == [("K", "<span><b>K</b></span> v")]
    assert labels('<p><b>Ünvan</b> küç. 57,<br> r.</p>') == [("Ünvan", "küç. 57,<br/> r.")]


def test_repeated_label_keeps_first_position_and_last_value():
    assert labels("<p><b>A</b>1</p><p><b>B</b>2</p><p><b>A</b>3</p>") == [("A", "3"), ("B", "2")]


def test_blank_paragraphs_and_paragraphs_without_bold_give_nothing():
    assert labels("<p> </p><p>text</p><p><b> </b></p>") == []


def test_empty_key_is_allowed_and_identical_bold_siblings_vanish():
    assert labels("<p><b></b>v</p>") == [("", "v")]
    assert labels("<p><b>K</b>1<b>K</b>2</p>") == [("K", "12")]


def test_reserialized_attributes_are_sorted():
    assert labels('<p><b>K</b><a title="t" href="/x">l</a></p>') == [("K", '<a href="/x" title="t">l</a>')]


def test_contact_name_and_contact_errors():
    page = '<article><div class="infocontact"><span class="glyphicon glyphicon-user"></span>{}</div></article>'
    assert detail_record(page.format(" Agent 7 "), P)["contact_raw"] == " Agent 7 "
    broken = detail_record(page.format("<b>Name</b>"), P)
    assert broken["contact_error"] and broken["contact_raw"] is None
    spaced = detail_record(page.format(" <b>Name</b>"), P)
    assert not spaced["contact_error"] and spaced["contact_raw"] == " "
    assert detail_record(page.format(""), P)["contact_raw"] is None


def test_page_without_article_has_header_only():
    rec = detail_record('<h1> T </h1><div id="telshow" data-id="5"></div>', P)
    assert rec["full_title_raw"] == " T " and not rec["has_article"]
    assert rec["token"] is None and rec["images"] is None


def test_token_attributes_missing_or_empty():
    rec = detail_record('<article></article><div id="telshow" data-id="5" data-rf=""></div>', P)
    assert rec["token"] == {"id": "5", "t": None, "h": None, "rf": ""}
    assert rec["images"] == []


def test_gallery_links_resolve_in_order_with_duplicates():
    rec = detail_record(
        '<div id="picsopen"><a rel="slider" href="/1.jpg"></a><a rel="slider"></a>'
        '<a rel="x slider" href="//cdn.example/2.jpg"></a><a rel="slider" href="/1.jpg"></a></div>'
        '<article></article>', P)
    assert rec["images"] == [BASE + "/1.jpg", "https://cdn.example/2.jpg", BASE + "/1.jpg"]
    broken = detail_record('<div id="picsopen"><a rel="slider" href="//[x"></a></div><article></article>', P)
    assert broken["gallery_error"]


def test_url_resolution():
    assert resolve(BASE, "/a-101.html?x=1") == BASE + "/a-101.html?x=1"
    assert resolve(BASE, "//cdn.example/x.jpg") == "https://cdn.example/x.jpg"
    assert resolve(BASE, "") == BASE
    assert resolve(BASE, "/a/../b/./c") == BASE + "/b/c"
    assert resolve(BASE, "//[x") is None


def test_foreign_links_resolve_against_the_page():
    links = page_links('<a href="/p">1</a><a>no</a><a href="q?x=1#f">2</a>', "https://site.example/dir/page")
    assert [(l["href"], l["resolved"]) for l in links] == [
        ("/p", "https://site.example/p"), ("q?x=1#f", "https://site.example/dir/q?x=1#f")]
    assert page_links('<a href="/p">1</a>', None)[0]["resolved"] is None


def test_references_that_cannot_be_encoded_become_replacement_characters():
    # Made-up title with an emoji written as two surrogate references.
    text = parse("<b>a&#55357;&#56832;</b>").text()
    assert text == "a��" and text.encode("utf-8")


def test_a_reference_of_thousands_of_digits_is_a_markup_error():
    with pytest.raises(MarkupError):
        parse("<b>&#" + "9" * 5000 + ";</b>")


def test_ordinary_tags_need_no_standard_parser(monkeypatch):
    def refuse(self, start):
        raise AssertionError("an ordinary tag was left to the standard parser")

    for name in ("parse_starttag", "parse_endtag"):
        monkeypatch.setattr(_PageReader, name, refuse)
    root = parse('<DIV class="a  b" id="x">t &amp; u<br/>\n\n<img src="/i.jpg" ><p>v</p></DIV> end')
    assert root.markup() == ('<[document]><div class="a b" id="x">t &amp; u<br/>\n<img src="/i.jpg"/><p>v</p></div> end'
                             '</[document]>')


@pytest.mark.parametrize("markup", [
    "a < b &amp; c<p>1 <2</p> &lt", "<p a='1' b=2 c>x</p ><a href=\"?a=1&amp;b=2\">y</a>", "<!DOCTYPE html><!-- <p> --><p>x",
    "<script>if (a<b) '<p>'</script ><p>y</p>", "<script><p>never closed", "<style/><p>x</p></br></>", "<p title=\"<b>\">x<b",
    "&#1;<p>&#1;</p>", "<textarea> \n </textarea><pre>\n\n<b> </b></pre><title>a<b>c</title>", "<a x=\"1\"y=\"2\"><b><i>z</b></i></a><![CDATA[q]]><?php r ?>",
])
def test_pages_read_in_pieces_give_the_standard_parsers_tree(markup):
    """Odd markup made up for the test."""
    whole = _PageReader()
    whole.read_rest(markup)
    whole.close_down_to(0)

    def nodes(root):
        return [(n.name, n.attrs, n.pos, n.end) if hasattr(n, "name") else (n.kind, n.data, n.parent.pos) for n in root.iter_nodes()]

    assert nodes(parse(markup)) == nodes(whole.root)


@pytest.mark.parametrize("href", ["/a-1.html", "/ə/b.c", "/a/../b", "/./a", "//h/a", "/a?b#c", "/a//b", "/a/", "/.a", " /a", "//h-1.example/a/b.jpg", "//h/../a", "//H/a"])
def test_plain_paths_resolve_like_all_links(href):
    for base in (BASE, BASE + "/x/y?z#w", "", "mailto:x", "rel/x"):
        assert resolve(base, href) == urljoin(base, href)


def test_card_markup_is_written_only_on_request():
    body = '<div class="nobj prod"><a href="/a-1.html">x</a></div>'
    (plain,), (full,) = card_records(body, P, with_html=False), card_records(body, P)
    assert full == plain | {"card_html": body}


# Made-up page parts: nested, unclosed and stray tags, comments, scripts, odd attributes.
ODD_PARTS = [
    '<article>', '</article>', '<p>', '</p>', '<b>', '</b>', 'x', 'y &amp; z', ' ', '\n ', '&nbsp;', '<br>', '<br/>', '</br>', '<p/>',
    '<!-- c -->', '<script>a<b "</p>"</script>', '<div class="infocontact">', '</div>', '<span class="glyphicon glyphicon-user">',
    '</span>', '<a rel="slider" href="?a=1&amp;b=2">', "<a rel=slider href='/2'>", '</a>', '<div id="picsopen">', '<i title="a>b">',
    '<div class="nobj  prod">', '<img src="//h/i.jpg">', '<H1>', '</h1>', '<b x="1" x="2">', '<a b=c/>', '<pre> </pre>', '&lt;b>x&lt;/b>',
]


def test_ordinary_pages_need_no_tree_and_give_the_same_fields(monkeypatch):
    choose = Random(7)
    bodies = ["<!DOCTYPE html>" + "".join(choose.choices(ODD_PARTS, k=choose.randint(2, 16))) for _ in range(3000)]

    def fields():
        return [(detail_record(body, P), card_records(body, P), page_links(body, BASE)) for body in bodies]

    assert sum(isinstance(read_page(body), Part) for body in bodies) > 1000
    found = fields()
    monkeypatch.setattr(pages, "read_page", parse)
    assert found == fields()


def test_nesting_is_worked_out_once_for_pages_of_one_template():
    first, second, other = [read_page(f"<article><p><b>{k}</b> {k}1<br></p>{more}</article>")
                            for k, more in (("Area", ""), ("Rooms", ""), ("Area", "<br/>"))]
    assert first.outline.shape is second.outline.shape
    assert first.outline.shape is not other.outline.shape
    assert label_pairs(second.find("article")) == [{"key": "Rooms", "value": "Rooms1<br/>"}]


def test_labels_without_other_markup_are_read_without_looking_through_the_paragraph(monkeypatch):
    page = read_page("<article><p>about <b>Area</b> 61 m²</p><p> <b> </b></p><p><b>x</b>&lt;b&gt;x&lt;/b&gt;</p></article>")
    expected = [{"key": "Area", "value": "about  61 m²"}, {"key": "x", "value": ""}]
    assert label_pairs(page.find("article")) == expected
    monkeypatch.setattr(Part, "children", property(lambda part: pytest.fail("the children were listed")))
    plain = read_page("<article><p>about <b>Area</b> 61 m²</p><p> <b> </b></p></article>")
    assert label_pairs(plain.find("article")) == expected[:1]


def test_paragraphs_without_a_label_are_passed_over():
    html = "<article><p>A &amp; B <b>Area</b> 61</p><p>text</p><p><b>Street</b> 5,<br>Baku</p><p>&lt;i <b>x</b></p></article>"
    page = read_page(html)
    assert isinstance(page, Part)
    first, *others = page.find("article").find_framed("p", "b")
    assert first == ["A & B ", "Area", " 61"]
    assert [p.text() for p in others] == ["Street 5,Baku", "<i x"]
    assert [p.text() for p in parse(html).find_framed("p", "b")] == ["A & B Area 61", "Street 5,Baku", "<i x"]
