"""Where a site keeps its data: base URL, page stride and the markers that
identify cards, fields, gallery and phone token in its markup."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    base_url: str = "https://listings.example"
    # Index page n is requested with offset start = stride * n.
    stride: int = 4
    # Index page: one card per div whose class list is exactly this.
    card_class: str = "nobj prod"
    # Promoted cards have these classes in any order, possibly among others.
    promoted_classes: tuple[str, ...] = ("nobj", "prod", "vip")
    category_class: str = "catshwopen"
    price_class: str = "sprice"
    # Listing page.
    code_class: str = "open_idshow"
    description_class: str = "infop100 fullteshow"
    contact_class: str = "infocontact"
    contact_icon_class: str = "glyphicon-user"
    date_class: str = "viewsbb"
    gallery_id: str = "picsopen"
    gallery_rel: str = "slider"
    token_id: str = "telshow"


DEFAULT_PROFILE = SiteProfile()
