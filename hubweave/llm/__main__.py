"""Command-line entry point for the corpus jobs: `python -m hubweave.llm <command>`."""

from hubweave.cli import main
from hubweave.llm.decontamination import benchmark_leaks
from hubweave.llm.exact_dedup import exact_duplicates
from hubweave.llm.language_id import document_languages
from hubweave.llm.licenses import license_scan
from hubweave.llm.line_dedup import repeated_lines
from hubweave.llm.lm_scoring import document_likelihoods
from hubweave.llm.mixing import source_mix
from hubweave.llm.near_dedup import near_duplicates
from hubweave.llm.page_archives import archived_pages
from hubweave.llm.toxicity import document_toxicity
from hubweave.llm.warc import normalise_archives

JOBS = (
    document_languages,
    exact_duplicates,
    repeated_lines,
    near_duplicates,
    benchmark_leaks,
    license_scan,
    document_toxicity,
    document_likelihoods,
    source_mix,
    archived_pages,
)

if __name__ == "__main__":
    main(functions=(*JOBS, normalise_archives))
