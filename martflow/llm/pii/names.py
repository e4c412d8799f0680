"""Reference data for names: given names by script and gender, titles and surname suffixes."""

# Common given names, by script and by the gender that they usually indicate.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika
        Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andreas Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Manuel Michael Miguel Mohammed Nicolas Paul Peter
        Philippe Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Юлия""".split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр
        Сергей""".split(),
    ("greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics. Only the abbreviated ones may be followed by a full stop.
SHORT_TITLES = "Dr Dra Mlle Mme Mr Mrs Ms Mx Prof Sr Sra".split()
LONG_TITLES = "Frau Herr Madame Miss Monsieur Señor Señora Господин Госпожа".split()

# Gendered suffixes of Russian and Greek surnames, which surrogates preserve.
SURNAME_ENDING = "(?<=..)(?:(?:ов|ев|ёв|ин)а?|ский|ская|ος|ου|ης|η)$"

# Consonants and vowels of each script, used to generate surrogate surnames.
CONSONANTS_AND_VOWELS = {
    "Cyrillic": ("бвгдзклмнпрстх", "аеиоу"),
    "Greek": ("βγδζκλμνπρστφχ", "αειοω"),
    "Latin": ("bcdfghklmnprstvw", "aeiou"),
}
