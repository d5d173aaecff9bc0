"""Default rule data.

Every list here is data that callers may replace.  The values are fixed by
the behaviour the pipeline must reproduce, so they are written out plainly,
in their natural order.
"""

# Namespace of the name-based (version 5) UUIDs given to envelopes, so an
# event seen twice (for example polled and backfilled) gets the same id.
ENVELOPE_NAMESPACE = "5e4d8b1a-6c9f-4e3a-9d2b-0f7a1c3e5b8d"

# Sources whose records are pre-coded and classified from their codes.
STRUCTURED_SOURCES = ("gdelt", "acled")
KNOWN_SOURCES = ("gdelt", "acled", "rss", "bluesky", "wikipedia", "telegram")

# Freshness gate: maximum age in days and the span of "historical" title years.
MAX_AGE_DAYS = 45
HISTORICAL_YEAR_PATTERN = r"(?U)\b(19\d{2}|20[0-1]\d|202[0-4])\b"

# Language gate: sample length and the non-Latin Unicode blocks counted
# (Cyrillic, Hebrew, Arabic, Devanagari, Thai, Hiragana+Katakana,
# CJK extension A, CJK unified ideographs, Hangul syllables).
LATIN_SAMPLE_CHARS = 400
NON_LATIN_RANGES = [
    (0x0400, 0x04FF),
    (0x0590, 0x05FF),
    (0x0600, 0x06FF),
    (0x0900, 0x097F),
    (0x0E00, 0x0E7F),
    (0x3040, 0x30FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7AF),
]

# Free-text classifier: (class, base confidence in hundredths, keywords),
# in priority order; the first class with any keyword hit wins.
TEXT_CLASSES = [
    (
        "terrorism",
        75,
        [
            "terrorist", "terrorism", "isis", "isil", "al-qaeda", "al qaeda",
            "boko haram", "al-shabaab", "al shabaab", "suicide bomb", "car bomb",
            "ied", "improvised explosive", "jihad", "jihadist", "extremist",
            "radicalize", "radicalise", "lone wolf", "hostage",
        ],
    ),
    (
        "protest",
        70,
        [
            "protest", "protester", "protestor", "demonstration", "demonstrator",
            "rally", "march", "uprising", "civil disobedience", "riot", "rioter",
            "unrest", "dissent", "strike action", "general strike",
            "tear gas", "water cannon", "rubber bullet",
        ],
    ),
    (
        "disaster",
        75,
        [
            "earthquake", "tsunami", "hurricane", "typhoon", "cyclone", "tornado",
            "flood", "flooding", "wildfire", "forest fire", "bushfire",
            "volcanic", "volcano", "eruption", "landslide", "mudslide",
            "drought", "famine", "pandemic", "epidemic", "outbreak",
        ],
    ),
    (
        "conflict",
        65,
        [
            "war", "warfare", "armed conflict", "military", "troops", "soldiers",
            "airstrike", "air strike", "bombing", "bombard", "shelling", "shell",
            "artillery", "missile", "rocket", "drone strike",
            "invasion", "invade", "offensive", "counteroffensive",
            "battle", "combat", "fighting", "firefight", "clash",
            "kill", "killed", "casualty", "casualties", "fatality", "fatalities",
            "wounded", "injured", "dead", "death toll",
            "siege", "blockade", "ceasefire", "cease-fire", "truce",
            "rebel", "insurgent", "insurgency", "militia", "guerrilla",
            "genocide", "ethnic cleansing", "massacre", "atrocity",
            "weapons", "ammunition", "arms", "warplane", "tank",
            "sniper", "ambush", "raid", "assault",
            "attack", "attacked",
        ],
    ),
    (
        "political",
        60,
        [
            "election", "vote", "voting", "ballot", "referendum",
            "coup", "coup d'etat", "martial law", "state of emergency",
            "sanction", "sanctions", "embargo", "diplomat", "diplomacy",
            "treaty", "agreement", "peace deal", "negotiation",
            "parliament", "congress", "senate", "legislation",
            "president", "prime minister", "government",
            "annex", "annexation", "sovereignty", "territorial",
            "nuclear deal", "arms control", "disarmament",
        ],
    ),
]
TEXT_DEFAULT = ("other", 10)
TEXT_CAP = 95
TEXT_STEP = 5

# Coded-event classifier: first two characters of the event code.
CAMEO_CLASSES = [
    ("conflict", 90, ["18", "19", "20"]),
    ("protest", 85, ["14"]),
    ("political", 70, ["01", "02", "03", "04", "05", "06", "07", "08"]),
]
CAMEO_DEFAULT = ("other", 30)

# Conflict-data classifier: exact lower-cased event-type labels, at 0.90.
ACLED_CLASSES = {
    "battles": "conflict",
    "violence against civilians": "conflict",
    "explosions/remote violence": "conflict",
    "riots": "protest",
    "protests": "protest",
    "strategic developments": "political",
}
ACLED_CONFIDENCE = 90
ACLED_DEFAULT = ("other", 30)

# Severity: thresholds of the Goldstein scale (strictly below) and of
# fatalities (strictly above), and the per-class bonus.
SEVERITY_BASE = 5
GOLDSTEIN_STEPS = [(-8.0, 9), (-5.0, 7), (-2.0, 6)]
GOLDSTEIN_ELSE = 4
FATALITY_STEPS = [(50, 10), (20, 9), (10, 8), (5, 7), (0, 6)]
FATALITY_ELSE = 4
SEVERITY_BONUS = {"terrorism": 2, "conflict": 1}

# Keyword gate of the social and wiki producers (substring match on lower case).
GATE_KEYWORDS = [
    "war", "conflict", "attack", "bomb", "bombing", "missile", "airstrike",
    "air strike", "drone strike", "shelling", "artillery", "explosion",
    "military", "troops", "soldiers", "army", "navy", "combat", "battle",
    "invasion", "incursion", "offensive", "ceasefire", "cease-fire",
    "casualty", "casualties", "killed", "wounded", "dead", "death toll",
    "genocide", "massacre", "atrocity", "war crime",
    "protest", "demonstration", "riot", "uprising", "unrest", "revolt",
    "coup", "coup d'état", "martial law", "state of emergency",
    "terrorism", "terrorist", "extremist", "insurgent", "militia",
    "hostage", "kidnapping", "assassination", "shooting",
    "refugee", "displaced", "humanitarian crisis", "famine",
    "sanctions", "embargo", "blockade",
    "earthquake", "tsunami", "hurricane", "typhoon", "cyclone", "flood",
    "wildfire", "volcanic eruption", "landslide",
    "nuclear", "chemical weapon", "biological weapon",
]

# Country code (ISO alpha-2, upper case) to event-table region.
REGION_OF_COUNTRY = {
    "AF": "south_asia", "PK": "south_asia", "IN": "south_asia", "BD": "south_asia",
    "LK": "south_asia", "NP": "south_asia", "MM": "southeast_asia",
    "TH": "southeast_asia", "PH": "southeast_asia", "VN": "southeast_asia",
    "MY": "southeast_asia", "ID": "southeast_asia", "KH": "southeast_asia",
    "CN": "east_asia", "TW": "east_asia", "JP": "east_asia", "KR": "east_asia",
    "KP": "east_asia", "MN": "east_asia", "HK": "east_asia",
    "IL": "middle_east", "PS": "middle_east", "LB": "middle_east",
    "SY": "middle_east", "IQ": "middle_east", "IR": "middle_east",
    "YE": "middle_east", "SA": "middle_east", "AE": "middle_east",
    "QA": "middle_east", "BH": "middle_east", "KW": "middle_east",
    "OM": "middle_east", "JO": "middle_east", "TR": "middle_east",
    "SD": "africa", "SS": "africa", "SO": "africa", "ET": "africa",
    "KE": "africa", "NG": "africa", "CD": "africa", "CF": "africa",
    "ML": "africa", "BF": "africa", "NE": "africa", "TD": "africa",
    "LY": "africa", "EG": "africa", "TN": "africa", "DZ": "africa",
    "MA": "africa", "MZ": "africa", "ZA": "africa", "UG": "africa",
    "RW": "africa", "BI": "africa", "AO": "africa", "GH": "africa",
    "SN": "africa", "CI": "africa", "SL": "africa", "LR": "africa",
    "CM": "africa",
    "UA": "europe", "RU": "europe", "BY": "europe", "PL": "europe",
    "DE": "europe", "FR": "europe", "GB": "europe", "IT": "europe",
    "ES": "europe", "RO": "europe", "GR": "europe", "RS": "europe",
    "XK": "europe", "BA": "europe", "HR": "europe", "ME": "europe",
    "MK": "europe", "AL": "europe", "MD": "europe", "GE": "europe",
    "AM": "europe", "AZ": "europe", "BE": "europe", "NL": "europe",
    "CH": "europe", "AT": "europe", "SE": "europe", "NO": "europe",
    "FI": "europe", "DK": "europe",
    "US": "north_america", "CA": "north_america", "MX": "north_america",
    "GT": "central_america", "HN": "central_america", "SV": "central_america",
    "NI": "central_america", "CR": "central_america", "PA": "central_america",
    "HT": "caribbean", "CU": "caribbean", "DO": "caribbean", "JM": "caribbean",
    "CO": "south_america", "VE": "south_america", "BR": "south_america",
    "AR": "south_america", "CL": "south_america", "PE": "south_america",
    "EC": "south_america", "BO": "south_america", "PY": "south_america",
    "UY": "south_america", "GY": "south_america",
    "AU": "oceania", "NZ": "oceania", "PG": "oceania", "FJ": "oceania",
}
REGION_UNKNOWN = "unknown"
REGION_OTHER = "other"
ALL_REGIONS = sorted(set(REGION_OF_COUNTRY.values())) + [REGION_UNKNOWN, REGION_OTHER]

# Dashboard fallback classifier for live events that arrive without a class.
FALLBACK_ACLED = [
    ("protest", ["protest", "riot"]),
    ("conflict", ["battle", "violence", "armed"]),
    ("terrorism", ["explosion", "remote"]),
    ("political", ["strategic"]),
]
FALLBACK_ACLED_ELSE = "conflict"
FALLBACK_CAMEO = [
    ("protest", ["14"]),
    ("conflict", ["17", "18", "19"]),
    ("terrorism", ["20"]),
]
FALLBACK_CAMEO_ELSE = "political"
FALLBACK_WORDS = [
    ("disaster", ["earthquake", "tsunami", "hurricane", "typhoon", "flood", "wildfire", "eruption"]),
    ("protest", ["protest", "riot", "demonstration", "march", "unrest"]),
    ("terrorism", ["terror", "bomb", "attack", "explosion", "assassinat", "hostage", "suicide"]),
    ("conflict", ["war", "conflict", "missile", "airstrike", "troops", "soldiers", "invasion",
                  "offensive", "combat", "battle", "ceasefire"]),
    ("political", ["election", "sanction", "treaty", "parliament", "summit", "diplomat"]),
]

# Dashboard text geocoder: ordered case-insensitive patterns and the point
# each one gives, as (pattern, [lon, lat]).  ``\b`` is an ASCII word boundary.
TEXT_PLACE_PATTERNS = [
    (r"\b(gaza|gaza strip|palestin|hamas|west bank|rafah|khan younis)", [34.4, 31.5]),
    (r"\b(israel|israeli|tel aviv|jerusalem|idf|netanyahu)", [35.0, 31.5]),
    (r"\b(lebanon|lebanese|beirut|hezbollah|hizbollah)", [35.5, 33.9]),
    (r"\b(syria|syrian|damascus|aleppo|idlib|assad)", [38.0, 35.0]),
    (r"\b(iraq|iraqi|baghdad|mosul|basra|kurdish|kurdistan)", [44.4, 33.3]),
    (r"\b(iran|iranian|tehran|irgc|persia|persian)", [53.7, 32.4]),
    (r"\b(yemen|yemeni|sana'a|sanaa|houthi|houthis|aden)", [47.5, 15.5]),
    (r"\b(saudi|saudi arabia|riyadh|mbs)", [45.1, 23.9]),
    (r"\b(turkey|turkish|ankara|istanbul|erdogan)", [35.2, 39.0]),
    (r"\b(jordan|jordanian|amman)", [36.2, 31.9]),
    (r"\b(qatar|qatari|doha)", [51.5, 25.3]),
    (r"\b(uae|emirates|dubai|abu dhabi)", [54.4, 24.5]),
    (r"\b(ukrain|ukrainian|kyiv|kiev|kharkiv|odessa|odesa|mariupol|donbas|donetsk|luhansk|zelensk)", [31.2, 49.0]),
    (r"\b(russia|russian|moscow|st\.?\s*petersburg|kremlin|putin|wagner)", [37.6, 55.8]),
    (r"\b(belarus|minsk)", [27.6, 53.9]),
    (r"\b(poland|warsaw)", [19.1, 52.2]),
    (r"\b(germany|berlin)", [13.4, 52.5]),
    (r"\b(france|paris)", [2.3, 48.9]),
    (r"\b(united kingdom|britain|london|england|uk\b)", [-0.1, 51.5]),
    (r"\b(spain|madrid)", [-3.7, 40.4]),
    (r"\b(italy|rome)", [12.5, 41.9]),
    (r"\b(greece|athens)", [23.7, 37.98]),
    (r"\b(serbia|belgrade)", [20.5, 44.8]),
    (r"\b(kosovo|pristina)", [21.2, 42.6]),
    (r"\b(moldova|chisinau|transnistria)", [28.8, 47.0]),
    (r"\b(sudan|khartoum|darfur)", [32.5, 15.5]),
    (r"\b(south sudan|juba)", [31.6, 4.9]),
    (r"\b(ethiopia|addis ababa|tigray)", [38.7, 9.0]),
    (r"\b(somalia|mogadishu|al.shabaab)", [45.3, 2.0]),
    (r"\b(libya|tripoli|benghazi)", [13.2, 32.9]),
    (r"\b(egypt|cairo|sinai)", [31.2, 30.0]),
    (r"\b(nigeria|lagos|abuja|boko haram)", [8.7, 9.1]),
    (r"\b(mali|bamako|sahel)", [-8.0, 17.5]),
    (r"\b(burkina faso|ouagadougou)", [-1.5, 12.4]),
    (r"\b(niger\b|niamey)", [2.1, 13.5]),
    (r"\b(chad\b|n'djamena)", [15.0, 12.1]),
    (r"\b(congo|kinshasa|drc|goma)", [15.3, -4.3]),
    (r"\b(rwanda|kigali)", [30.1, -1.9]),
    (r"\b(burundi|bujumbura)", [29.4, -3.4]),
    (r"\b(kenya|nairobi)", [36.8, -1.3]),
    (r"\b(uganda|kampala)", [32.6, 0.3]),
    (r"\b(cameroon|yaound)", [11.5, 3.9]),
    (r"\b(mozambique|maputo)", [32.6, -25.9]),
    (r"\b(south africa|johannesburg|cape town|pretoria)", [28.0, -26.2]),
    (r"\b(algeria|algiers)", [3.1, 36.8]),
    (r"\b(tunisia|tunis)", [10.2, 36.8]),
    (r"\b(morocco|rabat|casablanca)", [-6.8, 34.0]),
    (r"\b(china|beijing|shanghai|xinjiang|uyghur|tibet)", [116.4, 39.9]),
    (r"\b(taiwan|taipei)", [121.5, 25.0]),
    (r"\b(hong kong)", [114.2, 22.3]),
    (r"\b(japan|tokyo)", [139.7, 35.7]),
    (r"\b(korea\b|seoul|pyongyang|north korea|south korea|dprk)", [127.0, 37.6]),
    (r"\b(vietnam|hanoi)", [105.8, 21.0]),
    (r"\b(thailand|bangkok)", [100.5, 13.8]),
    (r"\b(philippines|manila)", [121.0, 14.6]),
    (r"\b(indonesia|jakarta)", [106.8, -6.2]),
    (r"\b(malaysia|kuala lumpur)", [101.7, 3.1]),
    (r"\b(singapore)", [103.8, 1.3]),
    (r"\b(myanmar|burma|rangoon|yangon|rohingya)", [96.1, 16.8]),
    (r"\b(india|delhi|mumbai|kashmir)", [77.2, 28.6]),
    (r"\b(pakistan|islamabad|karachi|lahore)", [73.0, 33.7]),
    (r"\b(afghanistan|kabul|taliban)", [69.2, 34.5]),
    (r"\b(bangladesh|dhaka)", [90.4, 23.8]),
    (r"\b(sri lanka|colombo)", [79.9, 6.9]),
    (r"\b(nepal|kathmandu)", [85.3, 27.7]),
    (r"\b(united states|u\.s\.?\b|america|washington|new york|california|texas|florida)", [-77.0, 38.9]),
    (r"\b(mexico|mexico city|tijuana|cartel)", [-99.1, 19.4]),
    (r"\b(canada|ottawa|toronto|montreal)", [-75.7, 45.4]),
    (r"\b(venezuela|caracas|maduro)", [-66.9, 10.5]),
    (r"\b(colombia|bogota|medellin)", [-74.1, 4.7]),
    (r"\b(brazil|brasilia|rio de janeiro|sao paulo)", [-47.9, -15.8]),
    (r"\b(argentina|buenos aires)", [-58.4, -34.6]),
    (r"\b(chile|santiago)", [-70.7, -33.4]),
    (r"\b(peru|lima)", [-77.0, -12.0]),
    (r"\b(haiti|port.au.prince)", [-72.3, 18.5]),
    (r"\b(cuba|havana)", [-82.4, 23.1]),
    (r"\b(australia|sydney|canberra|melbourne)", [149.1, -35.3]),
    (r"\b(new zealand|wellington)", [174.8, -41.3]),
]

# Rough centre of a country, by upper-case ISO alpha-2 code, as [lon, lat].
COUNTRY_CENTRES = {
    "US": [-98.6, 39.8], "RU": [105.3, 61.5], "CN": [104.2, 35.9], "IN": [78.9, 20.6],
    "BR": [-51.9, -14.2], "UA": [31.2, 48.4], "IL": [35.0, 31.5], "PS": [34.4, 31.5],
    "SY": [38.0, 35.0], "YE": [47.5, 15.5], "IQ": [44.4, 33.3], "IR": [53.7, 32.4],
    "AF": [69.2, 34.5], "PK": [69.3, 30.4], "SD": [32.5, 15.5], "SO": [45.3, 2.0],
    "LY": [18.0, 26.3], "ET": [40.5, 9.1], "NG": [8.7, 9.1], "CD": [21.8, -4.0],
    "MM": [96.1, 19.6], "VE": [-66.6, 6.4], "MX": [-102.6, 23.6], "CO": [-74.3, 4.6],
    "TR": [35.2, 39.0], "LB": [35.5, 33.9], "EG": [30.8, 26.8], "DZ": [1.7, 28.0],
    "MA": [-7.1, 31.8], "KR": [127.8, 35.9], "JP": [138.3, 36.2], "PH": [121.8, 12.9],
    "ID": [113.9, -2.5], "FR": [2.2, 46.2], "DE": [10.5, 51.2], "GB": [-3.4, 55.4],
    "IT": [12.6, 41.9], "ES": [-3.7, 40.5], "PL": [19.1, 51.9],
}

# Conflict-data citation links.
ACLED_DASHBOARD_URL = "https://acleddata.com/dashboard/"
ACLED_DASHBOARD_QUERY = "https://acleddata.com/dashboard/#/dashboard?country="
POST_URL_PREFIX = "https://bsky.app/profile/"
