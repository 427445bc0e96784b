"""Regex patterns, name lists and alphabets for detecting and pseudonymizing personal data (PII)."""

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Matched in this order, between word boundaries.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}+",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,3}\) ?\d{3,5}|\d{3}[ .-]\d{3})[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
}
# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Sr",
    "Sra",
    "Mme",
    "Mlle",
)

# Common given names by script and gender. Each is replaced by another name from the same group.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel "
    "Jane Jennifer Jessica Julia Katharina Laura Linda Lucia Maria Marie Mary Olivia Patricia Priya Sarah Sofia Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andreas Antonio Carlos Charles Daniel David François Giovanni James Javier João John "
    "José Joseph Juan Klaus Luis Michael Miguel Mohammed Nicolas Paul Pedro Peter Pierre Richard Robert Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}
# Family name suffixes that mark gender or descent. Surrogates preserve them.
FAMILY_ENDINGS = (
    "ová ski ska dóttir son ов ова ев ева ин ина ский ская ος ου ης".split()
)

# Each character is replaced by one from the same alphabet, so surrogates keep their script and stay pronounceable.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çćčđłńñřśšźżž",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
