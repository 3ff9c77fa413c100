"""The hospital graph: entities and relationships of the visits, doctors and
prescriptions extracts, as the version-1 hospital mapping declares them.

Patient and Appointment come from the denormalised visits extract, Doctor from
the doctor register and Prescription from the prescription extract.  Attends and
Handles link both ends of a visit row, Yields both ends of a prescription row, and
Writes joins visits to prescriptions on the appointment.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.mapping import Entity, Mapping, Relationship, TableBinding
from graphloom.sources.extracts import HOSPITAL_TABLES, read_tables

PATIENT = Entity("Patient", "Patient_ID", (TableBinding(
    "patient_visits", "patient_id", (("Patient_Name", "patient_name"), ("Patient_Age", "patient_age"))),))
APPOINTMENT = Entity("Appointment", "Appointment_ID", (TableBinding(
    "patient_visits", "appointment_id", (("Appointment_Date", "appointment_date"),)),))
DOCTOR = Entity("Doctor", "Doctor_ID", (TableBinding(
    "doctors_record", "doctor_id", (("Doctor_Name", "doctor_name"), ("Specialization", "specialization"))),))
PRESCRIPTION = Entity("Prescription", "Prescription_ID", (TableBinding(
    "prescription_record", "prescription_id", (("Diagnosis", "diagnosis"), ("Treatment", "treatment"))),))

ATTENDS = Relationship("Attends", "Patient", "Patient_ID", "patient_visits", "patient_id",
                       "Appointment", "Appointment_ID", "patient_visits", "appointment_id")
HANDLES = Relationship("Handles", "Doctor", "Doctor_ID", "patient_visits", "doctor_id",
                       "Appointment", "Appointment_ID", "patient_visits", "appointment_id")
YIELDS = Relationship("Yields", "Appointment", "Appointment_ID", "prescription_record", "appointment_id",
                      "Prescription", "Prescription_ID", "prescription_record", "prescription_id")
WRITES = Relationship("Writes", "Doctor", "Doctor_ID", "patient_visits", "doctor_id",
                      "Prescription", "Prescription_ID", "prescription_record", "prescription_id",
                      (("appointment_id", "appointment_id"),))

HOSPITAL_GRAPH = Mapping((PATIENT, DOCTOR, APPOINTMENT, PRESCRIPTION), (ATTENDS, HANDLES, YIELDS, WRITES))

# Batches of the incremental examples: lines extracted before this instant form
# the first (stored) run, the rest the later batch.
SECOND_BATCH_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)
DOCTOR_BACKFILL_FROM = datetime(2023, 1, 1, tzinfo=timezone.utc)


def before(ts: datetime) -> Column:
    """``extract_ts`` earlier than ``ts`` (an absolute instant, independent of session zone)."""
    return F.col("extract_ts") < F.timestamp_seconds(F.lit(int(ts.timestamp())))


def hospital_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, HOSPITAL_TABLES)
