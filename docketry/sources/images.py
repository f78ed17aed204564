"""Decode a binary column of photos on the executors with Java ImageIO.

Spark's image data source produces the same pixels, but requires the driver to list the files and keep the listing in
memory. Instead, ImageIO is called from a Java UDF, compiled on first use with Spark's bundled Janino compiler.
"""

from __future__ import annotations

from tempfile import TemporaryDirectory
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FUNCTION = "docketry_decode_image"
_CLASS = "DocketryImageDecoder"
# The array holds one image, or is empty if the bytes cannot be decoded.
_DECODER_RETURN_TYPE = "array<struct<width int, height int, pixels binary>>"
_DECODER_JAVA_SOURCE = """
import java.awt.color.ColorSpace;
import java.awt.image.BufferedImage;
import java.io.ByteArrayInputStream;
import javax.imageio.ImageIO;
import javax.imageio.stream.MemoryCacheImageInputStream;
import org.apache.spark.sql.Row;
import org.apache.spark.sql.RowFactory;
import org.apache.spark.sql.api.java.UDF1;

public class DocketryImageDecoder implements UDF1 {
    public Object call(Object content) {
        BufferedImage image;
        try {
            image = ImageIO.read(new MemoryCacheImageInputStream(new ByteArrayInputStream((byte[]) content)));
        } catch (Throwable damaged) {
            // Not only exceptions: a damaged header can claim a size that no heap holds.
            image = null;
        }
        if (image == null) return new Row[0];

        boolean isGrey = image.getColorModel().getColorSpace().getType() == ColorSpace.TYPE_GRAY;
        int width = image.getWidth(), height = image.getHeight();
        int channels = isGrey ? 1 : image.getColorModel().hasAlpha() ? 4 : 3;
        byte[] pixels = new byte[Math.toIntExact((long) width * height * channels)];
        int[] line = new int[width];
        for (int y = 0, at = 0; y < height; y++) {
            if (isGrey) image.getRaster().getSamples(0, y, width, 1, 0, line);
            else image.getRGB(0, y, width, 1, line, 0, width);
            for (int x = 0; x < width; x++) {
                for (int channel = 0; channel < channels; channel++) pixels[at++] = (byte) (line[x] >> 8 * channel);
            }
        }
        return new Row[] {RowFactory.create(new Object[] {width, height, pixels})};
    }
}
"""


def decode_images(files_df: DataFrame) -> DataFrame:
    """Replace `content` with `width`, `height` and 8-bit `pixels`, dropping rows that cannot be decoded.

    Pixels are in row-major order, as greyscale, BGR or, if the image has an alpha channel, BGRA.
    """
    if not files_df.sparkSession.catalog.functionExists(_FUNCTION):
        _register_decoder(files_df.sparkSession)
    return files_df.select(
        *files_df.drop("content").columns,
        F.inline(F.call_function(_FUNCTION, F.col("content"))),
    )


def _register_decoder(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_DECODER_JAVA_SOURCE)
    with TemporaryDirectory() as temp_dir:
        with ZipFile(f"{temp_dir}/{_CLASS}.jar", "w") as jar:
            jar.writestr(f"{_CLASS}.class", compiler.getBytecodes()[_CLASS])
        # The session copies the JAR and distributes that copy to the executors.
        spark._jsparkSession.addArtifact(jar.filename)
    decoder = compiler.getClassLoader().loadClass(_CLASS).newInstance()
    return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
        _DECODER_RETURN_TYPE
    )
    spark._jsparkSession.udf().register(_FUNCTION, decoder, return_type)
