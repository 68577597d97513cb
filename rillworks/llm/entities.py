"""Personal data (PII) definitions: a Java regular expression per entity kind, and name lists."""

from dataclasses import dataclass

# Common given names by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelia Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima
        Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Monika Nathalie Olivia
        Patricia Priya Sabine Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andreas Antonio Carlos Charles Daniel David François Giovanni Hans
        Jacques James Javier John José Joseph Juan Klaus Luis Matthew Michael Mohammed Paul Peter
        Pierre Rahul Richard Robert Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Titles that precede a family name.
_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()

# Particles that may start a family name. They are left unchanged.
_PARTICLES = ("da", "de", "de la", "del", "di", "van", "van den", "van der", "von")

# A character is replaced by one from the same alphabet, preserving its script and phonetic class.
DIGITS = "0123456789"
HEXADECIMAL = (DIGITS, "abcdef")
ALPHABETS = (
    DIGITS,
    "aeiou",
    "áàâäéèêëíîïóôöúùûü",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "bcdfghjklmnpqrstvwxyz",
)

# Digits, and Latin, Greek and Cyrillic letters.
_ALNUM = r"0-9A-Za-zÀ-ɏͰ-ӿ"
_OPEN = "(?<![0-9A-Za-z])"
_CLOSE = "(?![0-9A-Za-z])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_PREFIX = rf"(?:{_GIVEN_NAME_PATTERN}|(?:{'|'.join(_TITLES)})\.?) "
_MIDDLE_NAME = r"(?:\p{Lu}(?:\.|\p{Ll}{1,15}) )?"
_PARTICLE = f"(?:(?:{'|'.join(_PARTICLES)}) )?"
_WORD_START = r"(?=\p{Lu})(?<!\p{L})"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?+(?!\p{L})"
_SECRET_NAMES = "token|secret|password|passwd|api[_-]?key|access[_-]?key"

CAPITALISED_WORD = _WORD_START + _CAPITALISED


@dataclass(frozen=True)
class EntityKind:
    """A kind of PII whose mentions match the regex `shape`, with lookarounds `before` and `after`.

    A mention is identified by its normalised form: lowercased and, if `punctuated`, stripped of
    spaces, brackets, dots and dashes. The prefix and suffix of that form matched by `head` and
    `tail` are preserved in the surrogate.
    """

    name: str
    shape: str
    before: str = ""
    after: str = _CLOSE
    punctuated: bool = False
    head: str = ""
    tail: str = ""


_KEY_PREFIXES = "AKIA|gh[pousr]_|sk-|sk_live_|xox[abp]-"

# Order matters: a mention is classified as the first kind whose `shape` it matches.
ENTITY_KINDS = (
    EntityKind(
        "email",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,127}}+@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
        before=f"(?<![{_ALNUM}])",
        after="",
        tail=r"\.[^.]+",
    ),
    EntityKind(
        "ipv4", rf"(?:{_OCTET}\.){{3}}{_OCTET}", r"(?<!\d\.)", rf"{_CLOSE}(?!\.\d)"
    ),
    EntityKind(
        "ipv6",
        rf"(?:{_IPV6_GROUP}:){{7}}{_IPV6_GROUP}"
        rf"|[23Ff][0-9A-Fa-f]{{3}}:(?:{_IPV6_GROUP}:){{0,5}}(?::{_IPV6_GROUP}){{1,6}}",
    ),
    EntityKind(
        "card",
        r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        before=r"(?<!\d\.)",
        punctuated=True,
        head=r"\d",
    ),
    EntityKind("ssn", r"\d{3}-\d{2}-\d{4}", punctuated=True),
    EntityKind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}",
        punctuated=True,
        head=r"\+(?:[17]|\d\d)",
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        punctuated=True,
        head="[a-z]{2}",
    ),
    EntityKind(
        "api_key", rf"(?:{_KEY_PREFIXES})[\w-]{{16,255}}+", head=_KEY_PREFIXES.lower()
    ),
    EntityKind(
        "given_name",
        _GIVEN_NAME_PATTERN,
        _WORD_START,
        f"(?= {_MIDDLE_NAME}{_PARTICLE}{_CAPITALISED})",
    ),
    EntityKind(
        "family_name",
        _CAPITALISED,
        before=rf"{_WORD_START}(?<=(?<!\p{{L}})(?=\p{{Lu}}){_NAME_PREFIX}"
        f"{_MIDDLE_NAME}{_PARTICLE})",
        # Suffixes that indicate gender.
        tail="(?<=..)(?:[ое]ва?|ина?|ский|ская|ος|ου|ης|ová|sk[ia]|dóttir|sson)",
    ),
    EntityKind(
        "secret",
        r"""[^\s"',;]{0,255}[0-9A-Za-z]""",
        before=rf"""(?<=["'=:]|[=:] )(?<=(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?)"""
        r"""(?=[^\s"',;]{6})(?=[^\s"',;\d]{0,255}+["'\d])""",
    ),
)

# Mentions never start mid-word. Checking that first skips all alternatives at most positions.
_ALTERNATIVES = "|".join(
    f"{kind.before}(?:{kind.shape}){kind.after}" for kind in ENTITY_KINDS
)
MENTION_PATTERN = f"{_OPEN}(?:{_ALTERNATIVES})"

# Every text with a mention matches one of these patterns, which are much cheaper to evaluate.
PREFILTER_PATTERNS = (
    "[0-9@=:_-]",
    "AKIA",
    rf"{_WORD_START}{_NAME_PREFIX}{_PARTICLE}\p{{Lu}}",
)
