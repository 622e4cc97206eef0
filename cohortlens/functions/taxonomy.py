"""Fixed vocabularies: product category groups and payment types.

The values must match the upstream study exactly, misspellings included,
because they are data values found in ``product_category_name``.
"""

from __future__ import annotations

# Large product categories, in the column order of the order summary.
LARGE_CATEGORIES = [
    "home", "sports_leisure", "electronics_and_multimedia", "unknown", "toys",
    "auto", "tools_and_professional_material", "health_and_beauty", "pet_shop",
    "baby", "watches_gifts", "art_cinema_music", "stationery", "fashion",
    "other", "books", "security",
]

# Raw category names grouped into a large category (65 names, 10 groups).
# A raw name listed nowhere keeps its own name.
LARGE_CATEGORY_MEMBERS = {
    "home": [
        "bed_bath_table", "fixed_telephony", "furniture_bedroom",
        "furniture_decor", "furniture_living_room",
        "furniture_mattress_and_upholstery", "home_appliances",
        "home_appliances_2", "home_comfort_2", "home_confort", "housewares",
        "kitchen_dining_laundry_garden_furniture", "la_cuisine",
        "office_furniture", "small_appliances_home_oven_and_coffee"],
    "electronics_and_multimedia": [
        "computers", "computers_accessories", "consoles_games", "electronics",
        "small_appliances", "tablets_printing_image", "telephony"],
    "tools_and_professional_material": [
        "garden_tools", "agro_industry_and_commerce", "air_conditioning",
        "construction_tools_construction", "construction_tools_lights",
        "construction_tools_safety", "costruction_tools_garden",
        "costruction_tools_tools", "home_construction",
        "industry_commerce_and_business"],
    "health_and_beauty": ["perfumery", "health_beauty"],
    "baby": ["diapers_and_hygiene", "baby"],
    "art_cinema_music": [
        "audio", "art", "arts_and_craftmanship", "cds_dvds_musicals",
        "cine_photo", "dvds_blu_ray", "music", "musical_instruments"],
    "fashion": [
        "fashion_shoes", "fashio_female_clothing", "fashion_bags_accessories",
        "fashion_childrens_clothes", "fashion_male_clothing", "fashion_sport",
        "fashion_underwear_beach", "luggage_accessories"],
    "other": [
        "cool_stuff", "christmas_supplies", "drinks", "flowers", "food",
        "food_drink", "market_place", "party_supplies"],
    "books": ["books_technical", "books_general_interest", "books_imported"],
    "security": ["signaling_and_security", "security_and_services"],
}

# The three main categories; every other raw name, null included, is "other".
MAIN_CATEGORY_GROUPS = ["home", "electronics_and_multimedia", "health_and_beauty"]
MAIN_DEFAULT = "other"

# Category of an item whose product or category is missing or unlisted.
UNKNOWN_CATEGORY = "unknown"

# Payment types, in the column order of the order summary.
PAYMENT_TYPES = ["credit_card", "debit_card", "voucher", "boleto", "not_defined"]
UNLISTED_PAYMENT_TYPE = "not_defined"


def raw_to_large() -> dict[str, str]:
    """Raw category name -> large category, for the names that are regrouped."""
    return {raw: group for group, raws in LARGE_CATEGORY_MEMBERS.items()
            for raw in raws}


def raw_to_main() -> dict[str, str]:
    """Raw category name -> main category, for the names of the main groups."""
    return {raw: group for group in MAIN_CATEGORY_GROUPS
            for raw in LARGE_CATEGORY_MEMBERS[group]}
