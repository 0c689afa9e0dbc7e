"""Explicit schemas for every table the jobs read, and the seeded code tables.

Column names are the data contract shared with the stored tables, so they
keep their original spelling (``DTGSent``, ``DateofDeath`` and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw intake: every field of an intake CSV line as text, plus its file.
INTAKE_COLUMNS = [
    "SurveyRequestID", "UUID", "PracticeName", "PatientID", "PatientName", "Age", "Phone",
    "Email", "DateOfService", "ProviderTitle", "ServicingProvider", "LocationName",
    "VisitNumber", "PostDate", "DateOfDeath", "SurveyLink",
]
INTAKE_ROWS = _struct(("source_file", S), *[(c, S) for c in INTAKE_COLUMNS])

NOTICE_RECORD = T.StructType([
    T.StructField("eventTime", S),
    T.StructField("eventName", S),
    T.StructField("s3", T.StructType([
        T.StructField("bucket", T.StructType([T.StructField("name", S)])),
        T.StructField("object", T.StructType([
            T.StructField("key", S),
            T.StructField("size", L),
        ])),
    ])),
])
FILE_NOTICES = _struct(("notice_id", L), ("received_at", TS), ("Records", T.ArrayType(NOTICE_RECORD)))

PRACTICES = _struct(
    ("practice_code", S), ("practice_name", S), ("bucket", S), ("PlanID", I), ("age_min", I),
    ("go_live", D), ("template_sms", S), ("template_email", S),
)
LINE_PREFIXES = _struct(("prefix", S), ("line_type", I))
PROVIDERS = _struct(
    ("ProviderID", L), ("Title", S), ("ProviderLast", S), ("ProviderFirst", S),
    ("ProviderMiddle", S), ("ProviderEmail", S), ("SurveyURL", S),
)
LOCATIONS = _struct(
    ("LocationID", L), ("LocationName", S), ("Address", S), ("City", S), ("State", S), ("Country", S),
)
PATIENTS = _struct(
    ("PatientID", L), ("Imported", NTZ), ("Updated", NTZ), ("PatientLast", S), ("PatientFirst", S),
    ("PatientMiddle", S), ("Age", I), ("Death", D), ("Phone", S), ("PhoneType", I), ("Email", S),
    ("OptOut", I),
)
VISITS = _struct(
    ("VisitID", S), ("Updated", NTZ), ("PatientID", L), ("ProviderID", L), ("LocationID", L),
    ("DateOfService", D), ("DatePosted", D), ("VisitNumber", S), ("UUID", S), ("Responded", NTZ),
    ("Reported", D), ("Comments", S),
)
MESSAGES = _struct(
    ("MessageID", L), ("TypeID", I), ("Updated", NTZ), ("DTGSent", NTZ), ("VisitID", S), ("Sent", I),
    ("ReasonID", I), ("SurveyLink", S), ("Address", S), ("Comments", S),
)
SURVEY_ANSWERS = _struct(
    ("VisitID", S), ("SurveyID", S), ("DTG", NTZ), ("QuestionID", L), ("Question", S),
    ("AnswerID", L), ("Answer", S), ("Score", I),
)
RESPONSES = SURVEY_ANSWERS
OPTOUT_EVENTS = _struct(
    ("event_id", L), ("PatientID", L), ("action", S), ("channel", S), ("event_time", TS),
    ("received_at", TS), ("source", S), ("reply_text", S),
)
DELIVERY_EVENTS = _struct(
    ("event_id", L), ("MessageID", L), ("status", S), ("event_time", TS), ("received_at", TS),
    ("detail", S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "intake_rows": INTAKE_ROWS,
    "file_notices": FILE_NOTICES,
    "practices": PRACTICES,
    "line_prefixes": LINE_PREFIXES,
    "providers": PROVIDERS,
    "locations": LOCATIONS,
    "patients": PATIENTS,
    "visits": VISITS,
    "messages": MESSAGES,
    "survey_answers": SURVEY_ANSWERS,
    "optout_events": OPTOUT_EVENTS,
    "delivery_events": DELIVERY_EVENTS,
}

# Ledger codes used throughout the jobs.
TYPE_NONE, TYPE_PENDING, TYPE_SMS, TYPE_EMAIL = 0, 1, 2, 3
TYPE_FOLLOWUP_SMS, TYPE_FOLLOWUP_EMAIL, TYPE_RESEND_SMS, TYPE_RESEND_EMAIL = 4, 5, 6, 7
SMS_TYPES = (2, 4, 6)
EMAIL_TYPES = (3, 5, 7)
REAL_TYPES = (2, 3, 4, 5, 6, 7)

R_PENDING, R_SENT, R_UNDER_AGE, R_DECEASED = 1, 2, 3, 4
R_PHONE_BLANK, R_EMAIL_INVALID, R_PHONE_INVALID, R_OPTED_OUT = 5, 6, 7, 8
R_SEGMENT_PENDING, R_ARCHIVE, R_TOO_OLD = 9, 10, 11
R_SEGMENT_CREATED, R_SYSTEM_FAILURE, R_CAMPAIGN_PENDING, R_CAMPAIGN_CREATED = 12, 13, 14, 15

# Seeded messaging plans: (PlanID, PlanName, what the plan sends).
PLAN_ROWS = [
    (1, "ConnectSMS", "One text message."),
    (2, "ConnectEMail", "One email."),
    (3, "Connect", "A text message and an email, or the email only when texting is blocked."),
    (4, "OtherOne", "A text message, then a follow-up text, then a follow-up email."),
    (5, "OtherTwo", "A text message, then a follow-up text, then a follow-up email."),
]

# Seeded message types: (TypeID, Type label, meaning). The label of type 0 is
# the text 'NULL' and the label of type 2 keeps its stored spelling; reports
# show these labels as they are stored.
MESSAGE_TYPE_ROWS = [
    (0, "NULL", "No message is sent."),
    (1, "Pending", "Placeholder type before a channel is chosen."),
    (2, "IniitalSMS", "First survey invitation by text message."),
    (3, "InitialEmail", "First survey invitation by email."),
    (4, "FollowupSMS", "Follow-up text message."),
    (5, "FollowupEmail", "Follow-up email."),
    (6, "ResentSMS", "Second copy of the first text message."),
    (7, "ResentEmail", "Second copy of the first email."),
]

# Seeded status and refusal reasons: (ReasonID, Reason label, meaning).
REASON_ROWS = [
    (1, "Pending", "Decided to send; waiting for the delivery service."),
    (2, "Sent", "The delivery service created the campaign for this message."),
    (3, "Under age", "The patient is younger than the practice's minimum age."),
    (4, "Deceased", "The patient is deceased."),
    (5, "Phone blank", "No phone number is known."),
    (6, "Email Invalid", "The email address is blank or malformed."),
    (7, "Address Invalid", "The phone number is impossible or a landline."),
    (8, "Opted out", "The patient opted out of messaging."),
    (9, "Segment pending", "The recipient segment was imported; the campaign is not created yet."),
    (10, "Archive", "Not sent: the visit is too old or predates automated outreach."),
    (11, "Too old", "Not sent: the service date is more than 30 days back."),
    (12, "Segment created", "The delivery service created the recipient segment."),
    (13, "System failure.", "The delivery service reported a failure."),
    (14, "Campaign pending", "Creating the campaign failed; it will be retried."),
    (15, "Campaign created", "The delivery service created the campaign."),
]


def seed_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The fixed code tables as small local relations (5, 8 and 15 rows)."""
    return {
        "plans": spark.createDataFrame(PLAN_ROWS, "PlanID int, PlanName string, Description string"),
        "messageTypes": spark.createDataFrame(MESSAGE_TYPE_ROWS, "TypeID int, Type string, Comments string"),
        "reasons": spark.createDataFrame(REASON_ROWS, "ReasonID int, Reason string, Comments string"),
    }
