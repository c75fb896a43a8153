"""Tables stored as a plain folder of files at a fixed path, readable by any tool."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from touchline.sources.folders import Folder

_PART_FILE_PATTERN = r"part-[0-9]{5,}"


def truncate_and_load(
    df: DataFrame, path: str, file_format: str, options: Mapping[str, str]
) -> None:
    """Overwrite the table at ``path`` with ``df``.

    Spark's overwrite mode deletes the folder, including unrelated files, before writing the new
    data. This function instead writes to a hidden staging folder, then replaces the previous part
    files by name. Leftover part files are overwritten with zero-row files. Raises
    ``FileExistsError`` if the folder contains unrelated files. A failed load is safe to retry.
    """
    spark = df.sparkSession
    table = Folder(spark, path)

    def write_parts(output_df: DataFrame, folder: str) -> list[str]:
        output_df.write.format(file_format).options(**options).save(folder)
        return [f"{folder}/{name}" for name in Folder(spark, folder).visible_names()]

    with table.draft() as staging:
        parts = write_parts(df, f"{staging.path}/rows")
        extension = parts[0].rpartition("/")[2].partition(".")[2]
        existing_names = table.visible_names()
        for name in existing_names:
            if not re.fullmatch(rf"{_PART_FILE_PATTERN}\.{re.escape(extension)}", name):
                raise FileExistsError(
                    f"{table.path} holds {name}, which is not of this table"
                )

        staged_files = {
            f"part-{index:05d}.{extension}": part for index, part in enumerate(parts)
        }
        if stale_names := set(existing_names) - set(staged_files):
            [empty_part] = write_parts(df.limit(0), f"{staging.path}/empty")
            staged_files |= {
                name: staging.copy_in(empty_part, name) for name in stale_names
            }
        for name, part in staged_files.items():
            table.move_in(part, name)
