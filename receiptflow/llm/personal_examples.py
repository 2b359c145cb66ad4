"""The small labelled table that the personal-data labeller is trained on.

All people, numbers and addresses in it are made up. Sentences with slots are filled in several
times; sentences without slots show what is no personal data.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

FIRST = ("Anna", "Jonas", "Marie", "Pedro", "Lucía", "Émile", "Greta", "Tom", "Yuki", "Omar", "Sofía", "Karl", "Inès", "Ravi",
         "Jane", "Björn", "Chloé", "Diego", "Fatou", "Hans", "Julia", "Mateo", "Nina", "Paul", "Zoé", "Li", "Amadou", "Ruth")
LAST = ("Keller", "Moreau", "García", "Smith", "Müller", "Traoré", "Lindqvist", "O'Neill", "Novak", "Fischer", "Dubois", "Ortega",
        "Tanaka", "Singh", "Brown", "Schäfer", "Petit", "Molina", "Diallo", "Weber-Roth", "Jones", "Haddad", "Ivanov", "Wu")
WORDS = ("river", "office", "blue", "garden", "info", "market", "north", "sales", "maple", "stone", "cloud", "letter")
ENDINGS = ("com", "org", "net", "de", "fr", "es")
CALLS = ("000 555 0000", "(000) 555-0000", "0000 555000", "000-555-0000", "0000/555000", "00 00 55 50 00", "000.555.0000", "+1 (000) 555-0000")
ACCOUNTS = ("DE00 0000 0000 0000 0000 00", "FR00 0000 0000 0000 0000 0000 000", "ES0000000000000000000000", "GB00 AAAA 0000 0000 0000 00")
MAILS = ("{a} at {b} dot {c}", "{a} at {b} dot {c}", "{a} (at) {b} (dot) {c}", "{a}[at]{b}[dot]{c}", "{a} AT {b} DOT {c}", "{a} [at] {b} [dot] {c}")

SENTENCES = (
    "Please call {person} at {telephone} before noon.", "My name is {person} and I live nearby.", "Contact: {person}, phone {telephone}",
    "Tel. {telephone} or write to {mailbox} today.", "Dear Mr. {person}, thank you for your letter.", "Mrs. {person} can be reached on {telephone}.",
    "Transfer the amount to IBAN {account} by Friday.", "Account {account} belongs to Ms. {person}.", "Phone: {telephone}", "Email: {mailbox}",
    "You can mail me: {mailbox} any time.", "Signed by Dr. {person} on behalf of the board.", "Name: {person}", "call me on {telephone} tonight",
    "Bitte rufen Sie Herrn {person} unter {telephone} an.", "Mein Name ist {person} und ich wohne hier.", "Frau {person} hat am Montag geschrieben.",
    "Telefon: {telephone}, Fax folgt.", "Die IBAN lautet {account} bei der Bank.", "Schreiben Sie an {mailbox} wegen der Rechnung.",
    "Appelez Mme {person} au {telephone} avant midi.", "Je m'appelle {person} et je suis ici.", "Monsieur {person} est absent.",
    "Tél. {telephone} pour prendre rendez-vous.", "Le compte {account} est ouvert.", "Écrivez à {mailbox} pour en savoir plus.",
    "Llame a la Sra. {person} al {telephone} mañana.", "Me llamo {person} y soy de aquí.", "El Sr. {person} ha firmado.",
    "Teléfono: {telephone} de lunes a viernes.", "La cuenta es {account} del banco.", "Escriba a {mailbox} si tiene dudas.",
)
PLAIN = (
    "The meeting starts at noon and ends at three in the afternoon.", "On. Then it rained for hours and nobody came.",
    "In 2019 there were 1250 visitors, up from 980 in 2018.", "Order 48213 was shipped on 12 May 2021 in 3 boxes.",
    "THE END OF THE STORY WAS NOT WHAT WE EXPECTED", "Version 2.4.1 fixes issue 1187 and 23 others.", "It Is Written In Large Letters On The Wall",
    "He said that. They left. Nobody asked why. That was it.", "Total: 1,250.00 of 3,000.00 (41.7 %)", "See page 12, section 4.3 and table 7.",
    "a1b2c3d4e5f60718293a4b5c6d7e8f90 is the checksum of the file.", "look at the dot on the map and at the line below",
    "Monday, Tuesday and Wednesday are free. Thursday is not.", "And The Of In To. That With From It Was. By On At An.",
    "### TITLE ### *** text *** $$$ 100 %%% &&&", "COME!! AND!! SEE!! IT!! NOW!! IT!! IS!! FREE!!", "Scores were 12 14 9 and 22 17 31 over six games.",
    "Der Zug fährt um 8 Uhr vom Gleis 12 ab. Die Fahrt dauert 95 Minuten.", "Das Haus und der Garten. Die Katze schläft. Im Winter ist es kalt.",
    "Nicht auch. Und die. Enen der, ein Buch liegt auf dem Tisch.", "Le train part à 8 heures du quai 12. Il dure 95 minutes.",
    "Les enfants jouent. La maison est grande. Un chat dort. En été il fait chaud.", "El tren sale a las 8 del andén 12. Tarda 95 minutos.",
    "Los niños juegan. La casa es grande. Un gato duerme. En verano hace calor.", "The card number 4000123412341234 was shown on the screen.",
    "the of and to in is that for it as was with by on are at from", "la de que el en y a los se del las un por con una su",
    "der die und in den von zu das mit sich des auf für ist im", "le de un à être et en avoir que pour dans ce il qui ne sur",
    "From the hills. Over the river. Into the woods. Through the night.", "License 2.0 applies. Copyright 2020 The Authors. All rights reserved.",
    "password=abc123XYZ token: 99f3a1 key AKIAEXAMPLE", "Once. Upon a time. There was. In the land of. Yes. No.",
)
FILLINGS = 8
#: Pieces that invented words are put together from, common words between them, and the number of such sentences.
SYLLABLES = ("ka", "ren", "to", "mi", "sch", "ver", "ou", "éa", "lin", "der", "tion", "es", "un", "ció", "the", "an", "ü", "bre", "st", "or")
COMMON = ("is", "ist", "es", "de", "at", "dot", "an", "and", "the", "to", "on", "in", "by", "la", "und", "me", "of", "a", "it", "El", "Die", "Le", "am")
INVENTED = 800


def _number(form: str, rng: random.Random) -> str:
    return "".join(str(rng.randint(0, 9)) if c == "0" else rng.choice("BCKLMNRS") if c == "A" else c for c in form)


def _filled(kind: str, rng: random.Random) -> str:
    if kind == "person":
        return f"{rng.choice(FIRST)} {rng.choice(LAST)}"
    if kind == "telephone":
        return _number(rng.choice(CALLS), rng)
    if kind == "account":
        return _number(rng.choice(ACCOUNTS), rng)
    return rng.choice(MAILS).format(a=rng.choice(WORDS), b=rng.choice(WORDS), c=rng.choice(ENDINGS))


def _invented(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def label_sentences(sentences: tuple[str, ...], fillings: int = FILLINGS, seed: int = 7) -> list[tuple[str, list[str]]]:
    """(text, a label for each word) of sentences whose slots are filled `fillings` times, and as
    often with invented words, which show that a cue alone makes no personal data."""
    rng, found = random.Random(seed), []
    for sentence in sentences:
        for turn in range(2 * fillings if "{" in sentence else 1):
            words, labels, real = [], [], turn % 2 == 0
            for word in sentence.split():
                slot, _, rest = word.partition("}")
                kind = slot.partition("{")[2]
                new = (_filled(kind, rng) if real else " ".join(_invented(rng) for _ in range(rng.randint(1, 2)))) + rest if kind else word
                words += new.split()
                labels += [kind * real] * len(new.split())
            found.append((" ".join(words), labels))
    return found


def invented_sentences(n: int = INVENTED, seed: int = 11) -> list[tuple[str, list[str]]]:
    """Prose of invented words without personal data: capitals after full stops and now and then in
    between, numbers, decorated words, titles and lines in capitals."""
    rng, found = random.Random(seed), []
    for _ in range(n):
        loud, title, mark = rng.random() < 0.08, rng.random() < 0.25, rng.choice(("", "", "", "", "", "***", "!!", "###"))
        again = title and rng.random() < 0.5
        capitals, words, start = rng.choice((0, 0, 0.05, 0.2)), [], rng.random() < 0.7
        for _ in range(rng.randint(5, 15)):
            word = rng.choice(COMMON) if rng.random() < 0.3 else _invented(rng)
            if rng.random() < 0.03:
                word = str(rng.randint(1, 10 ** rng.choice((1, 2, 4, 4, 16))))
            elif loud or title or start or rng.random() < capitals:
                word = word.upper() if loud else word.capitalize()
            start = rng.random() < 0.3
            word = words[-1] if again and words else word
            words.append(word + ("." if start else rng.choice(("", "", "", "", ","))) + mark)
        found.append((" ".join(words), [""] * len(words)))
    return found


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The labelled table: text, and labels (one for each word, empty for no personal data)."""
    return spark.createDataFrame(label_sentences(SENTENCES) + 4 * label_sentences(PLAIN) + invented_sentences(), "text string, labels array<string>")
