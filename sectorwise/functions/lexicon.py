"""Word lists for name normalization and keyword flags."""

# Legal forms and their expansions, in replacement order.
LEGAL_FORMS = {
    "inc": "incorporated",
    "llc": "limited_liability_company",
    "corp": "corporation",
    "ltd": "limited",
    "co": "company",
    "plc": "public_limited_company",
    "gmbh": "german_limited",
    "sa": "sociedad_anonima",
    "nv": "naamloze_vennootschap",
    "ag": "aktiengesellschaft",
}

# Abbreviations that are expanded only when they match a whole token.
ABBREVIATIONS = {
    "intl": "international",
    "sys": "systems",
    "tech": "technology",
    "svcs": "services",
    "mfg": "manufacturing",
    "dist": "distribution",
    "dev": "development",
}

# Maps each flag, in output order, to the substrings of a lowercased name that set it.
INDUSTRY_FLAGS = {
    "industry_technology": (
        "tech",
        "software",
        "systems",
        "data",
        "digital",
        "cyber",
        "cloud",
        "ai",
    ),
    "industry_healthcare": (
        "health",
        "medical",
        "pharma",
        "bio",
        "hospital",
        "clinical",
        "care",
    ),
    "industry_financial": (
        "bank",
        "financial",
        "capital",
        "investment",
        "insurance",
        "fund",
    ),
    "industry_manufacturing": (
        "manufacturing",
        "industrial",
        "production",
        "factory",
        "materials",
    ),
    "industry_retail": ("retail", "store", "shop", "market", "consumer"),
    "industry_energy": (
        "energy",
        "power",
        "oil",
        "gas",
        "electric",
        "solar",
        "utility",
    ),
    "industry_telecom": ("telecom", "communication", "wireless", "network", "mobile"),
    "industry_education": (
        "education",
        "university",
        "college",
        "school",
        "academy",
        "learning",
    ),
    "industry_real_estate": (
        "real estate",
        "property",
        "realty",
        "housing",
        "construction",
    ),
    "industry_transportation": (
        "transport",
        "logistics",
        "shipping",
        "airline",
        "aviation",
        "freight",
    ),
}
LEGAL_TYPE_FLAGS = {
    "type_corporation": ("inc", "corp"),
    "type_llc": ("llc", "limited liability"),
    "type_limited": ("ltd", "limited"),
}
MEMBERSHIP_FLAGS = {
    "org_membership_style": ("association", "union", "chapter"),
    "org_chapter_structure": ("chapter",),
    "org_union_structure": ("union",),
}
SCOPE_FLAGS = {
    "scope_international": ("international", "global", "worldwide"),
}

# Frequent legal and membership words whose distribution across industries is reported with every training run.
COMMON_WORDS = (
    "incorporated",
    "corporation",
    "group",
    "association",
    "chapter",
    "union",
    "company",
    "the",
)

# Words that indicate the organization type, so they are not made stop words regardless of frequency.
INFORMATIVE_WORDS = (
    "group",
    "company",
    "corporation",
    "international",
    "systems",
    "services",
    "technologies",
    "solutions",
    "incorporated",
    "limited_liability_company",
    "limited",
    "association",
    "chapter",
    "union",
)

# Default English stop words, used when a job has no stop word table. Contractions are listed as fragments
# because the tokenizer splits on apostrophes.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is
    are was were be been being have has had having do does did doing a an the and but if or because as until
    while of at by for with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how all any both each few
    more most other some such no nor not only own same so than too very s t can will just don should now d ll
    m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn weren
    won wouldn
    """.split())
