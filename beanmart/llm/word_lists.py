"""Small lists of common words, all lowercase."""


def word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = word_set("""
    a an and are as at be but by for from has have he i in is it not of on or she that the they this to was we with you
    als auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
""")

# Other English words that often start a sentence or question, where capitalisation does not indicate a proper noun.
SENTENCE_OPENERS = word_set("""
    after all before calculate can compute did do does each every find given her his how if its let my now our so solve
    some suppose their then there these those what when where which while who whose why will
""")

# Single-word English numbers.
NUMBER_WORDS = word_set("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""")

# Units of length, mass, volume, time, currency and a few others: abbreviations first, then full names with plurals.
UNITS = word_set(
    "mm cm km ft feet inch inches mg kg lb lbs oz ml mph kph usd eur gbp yen percent"
) | {
    unit + suffix for unit in word_set("""
        millimeter millimetre centimeter centimetre meter metre kilometer kilometre foot yard mile
        milligram gram kilogram ton tonne ounce pound
        milliliter millilitre liter litre cup pint quart gallon
        second minute hour day week month year
        cent dollar euro franc peso rupee
        degree calorie joule watt volt
    """) for suffix in ("", "s")
}

# Words that indicate reported speech, in English, German, French and Spanish.
REPORTING_WORDS = word_set("""
    according alleged called calling insult insults phrase quote quoted reported said says slur term word words wrote
    beleidigung nannte sagte schrieb wort zitat
    citation dit écrit insulte mot traité
    cita dijo escribió insulto llamó palabra
""")

# Words that address the reader, in the same four languages.
SECOND_PERSON_WORDS = word_set("""
    u ur you you're your yours yourself
    bist dein deine dich dir
    êtes toi tu vous
    eres tú usted
""")
