"""Word lists for detecting personal names and replacing them with similar surrogates."""

# Common lowercase given names, keyed by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice amanda anna barbara camille carmen catherine charlotte claudia elena elizabeth emily
        emma fatima hannah isabel jane jennifer jessica julia karen laura linda lucia margaret maria marie mary monika
        nathalie olivia patricia priya sabine sarah sofia sophie susan ursula valentina""".split(),
    (
        "latin",
        "male",
    ): """ahmed alejandro andrew antonio carlos charles christopher daniel david edward francisco george
        hans jacques james javier john jorge joseph juan klaus luis manuel matthew michael miguel mohammed nicolas pablo
        paul peter philippe pierre rahul richard robert stefan thomas william wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей юрий".split(),
    (
        "greek",
        "female",
    ): "αικατερίνη βασιλική γεωργία δήμητρα ελένη ιωάννα μαρία παναγιώτα".split(),
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("arabic", "male"): "إبراهيم أحمد خالد محمد محمود مصطفى يوسف".split(),
}

# Honorifics that typically precede a name.
TITLES = "Dr Dra Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Srta".split()

# Surname suffixes that indicate gender or origin, longest first. These are preserved in surrogates.
SURNAME_ENDINGS = """dóttir ская ский ова ева ина ová ova eva ska ski son ов ев ин ος ης ας ου ov ev""".split()

# Classes of interchangeable characters: digits, and the vowels and consonants of each script.
CHARACTER_CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çñčłřśšźž",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
