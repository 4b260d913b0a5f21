"""Assessment reference data: subjects, measures and their vendor labels."""

from typing import NamedTuple

WIDA_TEST = "WIDA ACCESS"

# Maps each language domain of the English-proficiency test to the title of its result rows.
WIDA_DOMAINS = {
    domain: f"Proficiency Level - {domain.capitalize()}"
    for domain in "overall listening speaking reading writing comprehension literacy oral".split()
}

# The four directly tested domains; the others are composites of these.
WIDA_SKILLS = ("listening", "speaking", "reading", "writing")

ACT_SECTIONS = ("composite", "english", "math", "reading", "science", "stem")

ASPIRE_SUBJECTS = ("composite", "ela", "stem", "english", "reading", "math", "science")
# These combine two subjects and have no predicted ACT score.
ASPIRE_COMBINED_SUBJECTS = ("ela", "stem")

# Screening periods within a school year, in chronological order.
BENCHMARK_PERIODS = ("Beginning", "Middle", "End")
TOSCRF_WINDOWS = ("BOY", "MOY", "EOY")


class BenchmarkMeasure(NamedTuple):
    """A benchmark measure's label on charts and probes, and its score and date column names."""

    label: str
    score: str
    date: str


READING_MEASURES = (
    BenchmarkMeasure("FSF", "fsf_score", "fsf_date"),
    BenchmarkMeasure("LNF", "lnf_score", "lnf_date"),
    BenchmarkMeasure("PSF", "psf_score", "psf_date"),
    BenchmarkMeasure("NWF CLS", "nwf_cls_score", "nwf_date"),
    BenchmarkMeasure("NWF WWR", "nwf_wwr_score", "nwf_date"),
    BenchmarkMeasure("ORF WC", "orf_wc_score", "orf_date"),
    BenchmarkMeasure("ORF Accuracy", "orf_accuracy_score", "orf_date"),
    BenchmarkMeasure("Retell", "retell_score", "orf_date"),
    BenchmarkMeasure("Retell Quality", "retell_quality_score", "orf_date"),
    BenchmarkMeasure("Maze Adjusted", "maze_adjusted_score", "maze_date"),
    BenchmarkMeasure(
        "Reading Composite", "reading_composite_score", "reading_composite_date"
    ),
)

MATH_MEASURES = (
    BenchmarkMeasure("BQD", "bqd_score", "bqd_date"),
    BenchmarkMeasure("NIF", "nif_score", "nif_date"),
    BenchmarkMeasure("NNF", "nnf_score", "nnf_date"),
    BenchmarkMeasure("AQD", "aqd_score", "aqd_date"),
    BenchmarkMeasure("MNF", "mnf_score", "mnf_date"),
    BenchmarkMeasure("Comp", "comp_score", "comp_date"),
    BenchmarkMeasure("C&A", "ca_score", "ca_date"),
    BenchmarkMeasure("Math Composite", "math_composite_score", "math_composite_date"),
)

# Subjects of RISE, the state test for grades 3-8: their header labels and the grades tested.
RISE_TITLES = {"ela": "ELA", "math": "Math", "science": "Science", "writing": "Writing"}
RISE_SUBJECTS = tuple(RISE_TITLES)
RISE_GRADES = {
    "ela": (3, 4, 5, 6, 7, 8),
    "math": (3, 4, 5, 6, 7, 8),
    "science": (4, 5, 6, 7, 8),
    "writing": (5, 8),
}

# Maps each file expected in a RISE year directory to its subject and grade.
RISE_MANIFEST = {
    f"{subject}{grade}.csv": (subject, grade)
    for subject, grades in RISE_GRADES.items()
    for grade in grades
}

# Curriculum strands by subject, mapping the warehouse name to the state's label.
RISE_STRANDS = {
    "ela": {
        "language": "Language",
        "listening_comprehension": "Listening Comprehension",
        "reading_informational_text": "Reading Informational Text",
        "reading_literature": "Reading Literature",
    },
    "math": {
        "measurement_data_geometry": "Measurement and Data and Geometry",
        "number_operations_fractions": "Number and Operations - Fractions",
        "number_operations_base_ten": "Number and Operations in Base Ten",
        "operations_algebraic_thinking": "Operations and Algebraic Thinking",
        "expressions_equations": "Expressions and Equations",
        "geometry_stats_probability": "Geometry/Statistics and Probability",
        "ratios_proportional_relationships": "Ratios and Proportional Relationships",
        "the_number_system": "The Number System",
        "geometry": "Geometry",
        "statistics_probability": "Statistics and Probability",
        "functions": "Functions",
        "geometry_the_number_system": "Geometry / The Number System",
    },
    "science": {
        "energy_transfer": "Energy Transfer",
        "observable_patterns_sky": "Observable Patterns in the Sky",
        "organisms_functioning_environment": "Organisms Functioning in Their Environment",
        "wave_patterns": "Wave Patterns",
        "earth_systems_characteristics": "Characteristics and Interactions of Earth's Systems",
        "cycling_matter_ecosystems": "Cycling of Matter in Ecosystems",
        "properties_changes_matter": "Properties and Changes of Matter",
        "weather_patterns_climate": "Earth's Weather Patterns and Climate",
        "energy_affects_matter": "Energy Affects Matter",
        "stability_change_ecosystems": "Stability and Change in Ecosystems",
        "structure_motion_solar_system": "Structure and Motion within the Solar System",
        "changes_species_over_time": "Changes in Species Over Time",
        "changes_earth_over_time": "Changes to Earth Over Time",
        "forces_interactions_matter": "Forces are Interactions Between Matter",
        "reproduction_inheritance": "Reproduction and Inheritance",
        "structure_function_life": "Structure and Function of Life",
        "energy_stored_transferred": "Energy is Stored and Transferred in Physical Systems",
        "interactions_natural_systems": "Interactions with Natural Systems and Resources",
        "life_systems_matter_energy": "Life Systems Store and Transfer Matter and Energy",
        "matter_energy_physical_world": "Matter and Energy Interact in the Physical World",
    },
}

# Maps the state's overall and strand performance labels to numeric levels.
RISE_LEVELS = {
    "1 - Below Proficient": 1,
    "2 - Approaching Proficient": 2,
    "3 - Proficient": 3,
    "4 - Highly Proficient": 4,
    "Below Standard": 1,
    "At/Near Standard": 2,
    "Above Standard": 3,
}
PROFICIENT_LEVEL = 3

# The writing rubric through 2024-25: three traits for each of three prompts, with their headers.
_WRITING_TRAITS = {
    "conventions": "Conventions of Standard English",
    "evidence_elaboration": "Evidence and Elaboration",
    "purpose_focus_organization": "Purpose, Focus, and Organization",
}
WRITING_RUBRIC = {
    f"{prompt}_{trait}": f"{prompt.capitalize()}: {title}"
    for prompt in ("informative", "opinion", "argumentative")
    for trait, title in _WRITING_TRAITS.items()
}
