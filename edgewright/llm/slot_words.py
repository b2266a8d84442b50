"""Word lists for recognizing numbers and units in questions."""

# English number words.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
).split()

# Singular English units of length, area, volume, mass, time, currency and other measures.
_COUNTED_UNITS = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile "
    "acre hectare milliliter liter millilitre litre cup pint quart gallon "
    "milligram gram kilogram ton tonne ounce pound "
    "second minute hour day week month year cent dollar euro rupee "
    "degree volt watt joule newton calorie"
).split()

# Units with irregular plurals, and abbreviations.
_OTHER_UNITS = (
    "inch inches foot feet percent yen mm cm km ft yd ml mg kg oz lb lbs sec min hr hrs mph kph"
).split()

UNIT_WORDS = [*_COUNTED_UNITS, *[unit + "s" for unit in _COUNTED_UNITS], *_OTHER_UNITS]
