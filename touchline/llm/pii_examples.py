"""Starter training data for the PII tagger.

Covers PII formats that the regex patterns cannot detect, plus similar-looking negative examples.
Extend it with labelled lines from your own corpus. All names, addresses and numbers are synthetic.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.expressions import SPANS_SCHEMA

# One example per line, with each span annotated as {kind|text}.
_EXAMPLES = """\
Please ask Mr. {name|Oliver Penhale} about the delivery.
The patient was seen by Dr. {name|Amara Okonjo} on Tuesday.
Mrs {name|Whitlock} has moved abroad.
We thank Prof. {name|Ingrid M. Solvang} for the samples.
Dear {name|Tobias}, your parcel is on its way.
Dear Ms. {name|Ferreira-Lund}, we have received your letter.
My name is {name|Priya Raman} and I live nearby.
Hello, my name is {name|Declan}. How can I help?
Name: {name|Yusuf Karadag}
Kind regards, {name|Marta Vellacott}
Sincerely, {name|J. R. Ambrose}
Signed: {name|Helen Tarrow}, on behalf of the tenants.
A witness named {name|Colm Bardsley} came forward.
Bitte wenden Sie sich an Herr {name|Matthias Oberle} im Büro.
Das hat Frau {name|Lindqvist} gesagt. Niemand widersprach.
Le dossier de Mme {name|Claire Aubanel} est complet.
Ayer vino la señora {name|Inés Carrizo}, que vive cerca.
It was sent to Miss {name|Abernethy}. Nobody replied.
Attn: {name|Noor Haddadi}, accounts department
They spoke with Mx {name|Robin Ashgrove} and Dr {name|Pell} afterwards.
Dear {name|Casimir}, we are glad to hear it.
Dear {name|Odile}, please find the notes below.
Their name is {name|Bettany Crowle}.
Hi, my name is {name|Ravi Thorncroft}, from the library.
Send it to {address|14 Alder Street} before noon.
They live at {address|2210 North Quarry Road}, next to the school.
{address|7 Wren Lane} is the last house on the left.
Deliveries go to {address|883 Harbour Avenue}.
The flat at {address|52b Kestrel Court} was empty.
Billing address: {address|1600 Old Mill Drive}, second floor
We met outside {address|31 Linden Square} and walked on.
Return to {address|905 Sunset Ridge Boulevard} if undelivered.
Home: {address|66 Foxglove Rd}
The owner moved to {address|410 Cedar Ave} last spring.
Call {local_phone|555-0142} after six.
You can reach me on {local_phone|202-555-0187} at any time.
Phone: {local_phone|(415) 555-0133}
The desk answers at {local_phone|(312) 555-0171}, except on Sundays.
Tel. {local_phone|020 7946 0321} or write to us.
Fax: {local_phone|617.555.0109}
Mobile {local_phone|07700 900456} is switched off.
Please dial {local_phone|01632 960 874} and wait.
Leave a message on {local_phone|808-555-0164}. Somebody will answer.
Telephone: {local_phone|030 5550 1234}
Her office line is {local_phone|(646) 555-0118} now.
Try {local_phone|303.555.0150} if nobody picks up.
Just call me on {local_phone|555-0199} tonight.
SSN: {ssn|900-12-3456}
The form lists {ssn|987-65-4321} as the number.
Social security number {ssn|912-34-5678} was entered twice.
Their SSN is {ssn|955 40 1122}, according to the file.
Applicant {ssn|931-08-7745} was accepted.
It belongs to {ssn|999-21-0043}.
Write to {spelled_email|anna at example dot com} for details.
Contact: {spelled_email|j.doe [at] example [dot] org}
Questions go to {spelled_email|help (at) example (dot) net}.
Mail {spelled_email|sam42 AT example DOT com} if you are stuck.
Reach the editor, {spelled_email|lee.park at mail dot example dot org}, by Friday.
{spelled_email|maria_k [at] example [dot] com} is my new address.
Try {spelled_email|ops at example dot net} first.
The request came from {ipv6|2001:db8:85a3::8a2e:370:7334} at night.
Client {ipv6|2001:0db8:0000:0042:0000:8a2e:0370:7334} logged in.
Blocked: {ipv6|2001:db8::ff00:42:8329}
We traced it to {ipv6|fe80::1ff:fe23:4567:890a}.
{ipv6|2001:db8:4:1:a:b:c:d} keeps reconnecting.
A login from {ipv6|2001:db8:a::17} was refused.
The router has {ipv6|fd00:12:3::c4:1} as its address.
The meeting starts at 10:30:15 and ends at 11:45.
We met at noon at the station, at last.
Look at this and at that before you decide.
A red dot marks the spot at which the river bends.
Dinner is at eight on the dot.
The dot com years ended at once.
Order 4471-2290 was shipped on 2024-03-18.
Invoice 202-118-9034 is overdue by 30 days.
Part 118-22-9051 replaces the older valve.
ISBN 978-0-00-000000-2 is out of print.
Version 10.4.2 fixes build 20240117.
Serial 5520 1187 3346 is printed underneath.
The years 1914-1918 and 1939-1945 are covered in pages 120-1450.
In 1998 about 12 500 people lived there, and 14 200 in 2010.
It costs 1,299.00 and weighs 3.75 kg.
The score was 3-2 after 90 minutes.
The constant is 3.14159 and the sum 4000123456789010 is too large.
Hosts like 10.0.0.1 and 999.12.7.300 appear in the log.
Use info@example.com or the form at https://example.com/contact today.
The checksum 9f86d081884c7d659a2feaa0c55ad015 did not match.
Set retries = 5 and mode="fast" in the file.
Licensed under the Example License, Version 2.0.
This work is released under the General Public Terms, version 3.
Chapter 12 Winter Storms begins on page 204.
The 3 Musketeers and 101 Dalmatians were on the shelf.
The road was closed and the street stayed empty.
We took a 20 minute drive along the lane.
It is a square of 40 metres, said the court.
Wall Street fell while Main Street carried on.
The name of the game is patience.
That name is common in the north.
The treaty was signed in Vienna by both sides.
It was named after the river. Few know that.
Bread is dear this year. Prices keep rising.
You will miss the train. Hurry up.
They call it home. Others call it a ruin.
My phone is broken and the fax has gone.
Social life needs security and time.
New York and Los Angeles are far apart.
The United Nations met in Geneva on Monday.
Yes. No. Maybe. Nobody knows.
Stop. Look, listen. Then cross the road.
It is. So it is. That is All Saints Day.
This is London, and that is Paris.
What it is. Nothing more, nothing less.
Rain. Wind and hail. In the end, snow.
And, as it was. The rest is known. To be continued.
Der Zug kommt spät. Die Leute warten am Bahnhof.
Im Sommer. Das Haus und der Garten sind schön.
Le temps est beau. Les enfants jouent dans la cour.
Été. Automne, hiver et printemps.
El día es largo. Los niños están en la escuela.
WARNING!! DO NOT OPEN THE DOOR!!
home | news | About. | sport | Contact | at | help
buy### now$$$ Cheap*** offers&&& here%%%
Again Again Again Again at at at at is is is is
The
Summary
It was the end of the day and all of them went home.
Well. Perhaps. Later on we shall see what it is. Soon. Then again, who can tell.
So be it. Enough. Nothing else was said. Quiet. Evening came. Night. Morning again.
A Short History Of Nearly Every Bridge Ever Built Across The Great Northern Rivers And Their Tolls
Home News Sport Weather Travel Culture Future Video Audio Search Menu Help Terms Privacy Cookies
Apples, Pears, Plums, Cherries, Figs, Dates, Limes, Grapes, A, B, C, D, E, F, G, H, I, J, K, L
Here it is. Take it. That is how it is. Others agree. What are you looking at. Nothing.
at at at at at at at at at at at at at at at at at at at at
Plan A. Nobody liked it. Option B. Somewhat better.
BIG!! SUMMER!! SALE!! EVERYTHING!! MUST!! GO.!! HURRY,!! WHILE!! STOCKS!! LAST!!
the river runs past the old mill and under the bridge before it turns towards the sea at last
when the wind drops the boats stay in and the crews mend their nets or sit talking on the quay
"""
_ANNOTATION_PATTERN = re.compile(r"\{(\w+)\|([^}]*)\}")


def parse_annotated_line(line: str) -> dict:
    """Parse a line with ``{kind|text}`` annotations into its plain ``text`` and ``spans``."""
    text, *parts = _ANNOTATION_PATTERN.split(line)
    spans = []
    for kind, span_text, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append(
            {"kind": kind, "start": len(text), "end": len(text) + len(span_text)}
        )
        text += span_text + trailing_text
    return {"text": text, "spans": spans}


def load_starter_examples(spark: SparkSession) -> DataFrame:
    """Return the starter examples as a DataFrame with ``text`` and ``spans`` columns."""
    arrow_table = pa.Table.from_pylist(
        [parse_annotated_line(line) for line in _EXAMPLES.splitlines()]
    )
    return spark.createDataFrame(arrow_table, f"text string, spans {SPANS_SCHEMA}")
